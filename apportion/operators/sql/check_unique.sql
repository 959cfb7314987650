-- Key values held by two or more rows.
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
