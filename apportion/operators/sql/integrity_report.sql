-- Breaches per table and constraint from the four checks.
WITH nn AS (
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
), rg AS (
SELECT 'cost_entries' AS table_name, 'check:amount_usd' AS constraint_name, CAST(id AS VARCHAR) AS row_key
FROM cost_entries WHERE amount_usd < 0
UNION ALL
SELECT 'allocation_rules', 'check:percent', CAST(id AS VARCHAR)
FROM allocation_rules WHERE percent <= 0 OR percent > 100
UNION ALL
SELECT 'allocations', 'check:allocated_amount', CAST(id AS VARCHAR)
FROM allocations WHERE allocated_amount < 0
), uq AS (
SELECT 'cost_centers' AS table_name, 'pk:id' AS constraint_name, CAST(id AS VARCHAR) AS row_key, count(*) AS row_count
FROM cost_centers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'cost_centers', 'unique:name', name, count(*)
FROM cost_centers WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'program_cohorts', 'pk:id', CAST(id AS VARCHAR), count(*)
FROM program_cohorts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'program_cohorts', 'unique:cohort_code', cohort_code, count(*)
FROM program_cohorts WHERE cohort_code IS NOT NULL GROUP BY cohort_code HAVING count(*) > 1
UNION ALL
SELECT 'cost_entries', 'pk:id', CAST(id AS VARCHAR), count(*)
FROM cost_entries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'allocation_rules', 'pk:id', CAST(id AS VARCHAR), count(*)
FROM allocation_rules WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'allocation_rules', 'unique:center_id,cohort_id,effective_start',
       CAST(center_id AS VARCHAR) || '|' || CAST(cohort_id AS VARCHAR) || '|' || strftime(effective_start, '%Y-%m-%d'),
       count(*)
FROM allocation_rules
WHERE center_id IS NOT NULL AND cohort_id IS NOT NULL AND effective_start IS NOT NULL
GROUP BY center_id, cohort_id, effective_start HAVING count(*) > 1
UNION ALL
SELECT 'allocations', 'pk:id', CAST(id AS VARCHAR), count(*)
FROM allocations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'allocations', 'unique:cost_entry_id,cohort_id',
       CAST(cost_entry_id AS VARCHAR) || '|' || CAST(cohort_id AS VARCHAR), count(*)
FROM allocations WHERE cost_entry_id IS NOT NULL AND cohort_id IS NOT NULL
GROUP BY cost_entry_id, cohort_id HAVING count(*) > 1
), fk AS (
SELECT 'cost_entries' AS table_name, 'fk:center_id' AS constraint_name, CAST(id AS VARCHAR) AS row_key
FROM cost_entries x WHERE center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.id = x.center_id)
UNION ALL
SELECT 'allocation_rules', 'fk:center_id', CAST(id AS VARCHAR)
FROM allocation_rules x WHERE center_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.id = x.center_id)
UNION ALL
SELECT 'allocation_rules', 'fk:cohort_id', CAST(id AS VARCHAR)
FROM allocation_rules x WHERE cohort_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM program_cohorts p WHERE p.id = x.cohort_id)
UNION ALL
SELECT 'allocations', 'fk:cohort_id', CAST(id AS VARCHAR)
FROM allocations x WHERE cohort_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM program_cohorts p WHERE p.id = x.cohort_id)
UNION ALL
SELECT 'allocations', 'fk:cost_entry_id', CAST(id AS VARCHAR)
FROM allocations x WHERE cost_entry_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_entries p WHERE p.id = x.cost_entry_id)
)
SELECT 'not_null' AS check_kind, table_name, constraint_name, count(*) AS violations FROM nn GROUP BY 1, 2, 3
UNION ALL
SELECT 'range', table_name, constraint_name, count(*) FROM rg GROUP BY 1, 2, 3
UNION ALL
SELECT 'unique', table_name, constraint_name, count(*) FROM uq GROUP BY 1, 2, 3
UNION ALL
SELECT 'foreign_key', table_name, constraint_name, count(*) FROM fk GROUP BY 1, 2, 3
