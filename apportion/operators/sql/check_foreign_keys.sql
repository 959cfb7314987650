-- Non-null references that match no parent row.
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
