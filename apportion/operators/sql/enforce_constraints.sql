WITH centers AS (
  SELECT id, CASE WHEN fault IS NOT NULL THEN fault WHEN id > min(id) FILTER (fault IS NULL) OVER (PARTITION BY name) THEN 'unique' END AS reason
  FROM (SELECT *, CASE WHEN name IS NULL OR owner IS NULL OR created_at IS NULL THEN 'not_null' END AS fault FROM cost_centers)
), cohorts AS (
  SELECT id, CASE WHEN fault IS NOT NULL THEN fault WHEN id > min(id) FILTER (fault IS NULL) OVER (PARTITION BY cohort_code) THEN 'unique' END AS reason
  FROM (
    SELECT *, CASE WHEN cohort_code IS NULL OR program_name IS NULL OR region IS NULL OR start_date IS NULL OR created_at IS NULL THEN 'not_null' END AS fault
    FROM program_cohorts
  )
), good_centers AS (SELECT id FROM centers WHERE reason IS NULL),
good_cohorts AS (SELECT id FROM cohorts WHERE reason IS NULL),
entries AS (
  SELECT id, CASE
    WHEN center_id IS NULL OR incurred_on IS NULL OR vendor IS NULL OR category IS NULL OR amount_usd IS NULL OR created_at IS NULL THEN 'not_null'
    WHEN amount_usd < 0 THEN 'range'
    WHEN center_id NOT IN (SELECT id FROM good_centers) THEN 'foreign_key' END AS reason
  FROM cost_entries
), good_entries AS (SELECT id FROM entries WHERE reason IS NULL),
rules AS (
  SELECT id, CASE WHEN fault IS NOT NULL THEN fault
    WHEN id > min(id) FILTER (fault IS NULL) OVER (PARTITION BY center_id, cohort_id, effective_start) THEN 'unique' END AS reason
  FROM (
    SELECT *, CASE
      WHEN center_id IS NULL OR cohort_id IS NULL OR percent IS NULL OR effective_start IS NULL OR created_at IS NULL THEN 'not_null'
      WHEN percent <= 0 OR percent > 100 THEN 'range'
      WHEN center_id NOT IN (SELECT id FROM good_centers) OR cohort_id NOT IN (SELECT id FROM good_cohorts) THEN 'foreign_key' END AS fault
    FROM allocation_rules
  )
), ledger AS (
  SELECT id, CASE WHEN fault IS NOT NULL THEN fault
    WHEN id > min(id) FILTER (fault IS NULL) OVER (PARTITION BY cost_entry_id, cohort_id) THEN 'unique' END AS reason
  FROM (
    SELECT *, CASE
      WHEN cost_entry_id IS NULL OR cohort_id IS NULL OR allocated_amount IS NULL OR method IS NULL OR created_at IS NULL THEN 'not_null'
      WHEN allocated_amount < 0 THEN 'range'
      WHEN cohort_id NOT IN (SELECT id FROM good_cohorts) OR cost_entry_id NOT IN (SELECT id FROM good_entries) THEN 'foreign_key' END AS fault
    FROM allocations
  )
)
SELECT 'cost_centers' AS table_name, id AS row_id, reason FROM centers WHERE reason IS NOT NULL
UNION ALL SELECT 'program_cohorts', id, reason FROM cohorts WHERE reason IS NOT NULL
UNION ALL SELECT 'cost_entries', id, reason FROM entries WHERE reason IS NOT NULL
UNION ALL SELECT 'allocation_rules', id, reason FROM rules WHERE reason IS NOT NULL
UNION ALL SELECT 'allocations', id, reason FROM ledger WHERE reason IS NOT NULL
