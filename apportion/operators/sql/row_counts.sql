-- Row counts of the dimensions, the ledger and six audit reports.
WITH known AS (
  SELECT e.*, c.name AS cost_center FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
)
SELECT 'cost_centers' AS relation, count(*) AS row_count FROM cost_centers
UNION ALL SELECT 'program_cohorts', count(*) FROM program_cohorts
UNION ALL SELECT 'allocations', count(*) FROM allocations
UNION ALL SELECT 'allocation_gaps', count(*) FROM known
UNION ALL SELECT 'rule_coverage', count(*) FROM (
  SELECT DISTINCT c.name, r.effective_start, r.effective_end
  FROM allocation_rules r JOIN cost_centers c ON c.id = r.center_id)
UNION ALL SELECT 'center_allocation_balance', count(*) FROM (
  SELECT DISTINCT cost_center, date_trunc('month', incurred_on) FROM known)
UNION ALL SELECT 'entry_allocation_status', count(*) FROM known
UNION ALL SELECT 'center_allocation_variance', count(*) FROM (
  SELECT DISTINCT cost_center, date_trunc('month', incurred_on) FROM known)
UNION ALL SELECT 'cohort_category_monthly', count(*) FROM (
  SELECT DISTINCT p.cohort_code, p.program_name, e.category, date_trunc('month', e.incurred_on)
  FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id
  JOIN program_cohorts p ON p.id = a.cohort_id)
