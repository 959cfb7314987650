-- Row count of each stored table.
SELECT 'cost_centers' AS table_name, count(*) AS row_count FROM cost_centers
UNION ALL SELECT 'program_cohorts', count(*) FROM program_cohorts
UNION ALL SELECT 'cost_entries', count(*) FROM cost_entries
UNION ALL SELECT 'allocation_rules', count(*) FROM allocation_rules
UNION ALL SELECT 'allocations', count(*) FROM allocations
