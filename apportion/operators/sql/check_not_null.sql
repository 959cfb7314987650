-- Nulls in declared NOT NULL columns of the five stored tables.
SELECT 'cost_centers' AS table_name, 'not_null:' || col AS constraint_name, CAST(id AS VARCHAR) AS row_key
FROM (SELECT id, unnest(['id', 'name', 'owner', 'created_at']) AS col,
             unnest([id IS NULL, name IS NULL, owner IS NULL, created_at IS NULL]) AS missing
      FROM cost_centers) WHERE missing
UNION ALL
SELECT 'program_cohorts', 'not_null:' || col, CAST(id AS VARCHAR)
FROM (SELECT id, unnest(['id', 'cohort_code', 'program_name', 'region', 'start_date', 'created_at']) AS col,
             unnest([id IS NULL, cohort_code IS NULL, program_name IS NULL, region IS NULL,
                     start_date IS NULL, created_at IS NULL]) AS missing
      FROM program_cohorts) WHERE missing
UNION ALL
SELECT 'cost_entries', 'not_null:' || col, CAST(id AS VARCHAR)
FROM (SELECT id, unnest(['id', 'center_id', 'incurred_on', 'vendor', 'category', 'amount_usd', 'created_at']) AS col,
             unnest([id IS NULL, center_id IS NULL, incurred_on IS NULL, vendor IS NULL, category IS NULL,
                     amount_usd IS NULL, created_at IS NULL]) AS missing
      FROM cost_entries) WHERE missing
UNION ALL
SELECT 'allocation_rules', 'not_null:' || col, CAST(id AS VARCHAR)
FROM (SELECT id, unnest(['id', 'center_id', 'cohort_id', 'percent', 'effective_start', 'created_at']) AS col,
             unnest([id IS NULL, center_id IS NULL, cohort_id IS NULL, percent IS NULL,
                     effective_start IS NULL, created_at IS NULL]) AS missing
      FROM allocation_rules) WHERE missing
UNION ALL
SELECT 'allocations', 'not_null:' || col, CAST(id AS VARCHAR)
FROM (SELECT id, unnest(['id', 'cost_entry_id', 'cohort_id', 'allocated_amount', 'method', 'created_at']) AS col,
             unnest([id IS NULL, cost_entry_id IS NULL, cohort_id IS NULL, allocated_amount IS NULL,
                     method IS NULL, created_at IS NULL]) AS missing
      FROM allocations) WHERE missing
