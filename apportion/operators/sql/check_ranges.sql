-- Negative amounts and percents outside (0, 100].
SELECT 'cost_entries' AS table_name, 'check:amount_usd' AS constraint_name, CAST(id AS VARCHAR) AS row_key
FROM cost_entries WHERE amount_usd < 0
UNION ALL
SELECT 'allocation_rules', 'check:percent', CAST(id AS VARCHAR)
FROM allocation_rules WHERE percent <= 0 OR percent > 100
UNION ALL
SELECT 'allocations', 'check:allocated_amount', CAST(id AS VARCHAR)
FROM allocations WHERE allocated_amount < 0
