-- Row counts of the nine standard reports, in production order.
WITH known AS (
  SELECT e.*, c.name AS cost_center FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
), cm AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT p.cohort_code, p.program_name, date_trunc('month', e.incurred_on)
    FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id JOIN program_cohorts p ON p.id = a.cohort_id)
), months AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT cost_center, date_trunc('month', incurred_on) FROM known)
), ccm AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT p.cohort_code, p.program_name, e.category, date_trunc('month', e.incurred_on)
    FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id JOIN program_cohorts p ON p.id = a.cohort_id)
), un AS (
  SELECT count(*) AS n FROM known k WHERE NOT EXISTS (SELECT 1 FROM allocations a WHERE a.cost_entry_id = k.id)
), rc AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT c.name, r.effective_start, r.effective_end
    FROM allocation_rules r JOIN cost_centers c ON c.id = r.center_id)
)
SELECT 'cohort_monthly' AS report, 1 AS position, (SELECT n FROM cm) AS row_count
UNION ALL SELECT 'center_monthly', 2, (SELECT n FROM months)
UNION ALL SELECT 'center_allocation_balance', 3, (SELECT n FROM months)
UNION ALL SELECT 'cohort_category_monthly', 4, (SELECT n FROM ccm)
UNION ALL SELECT 'center_allocation_variance', 5, (SELECT n FROM months)
UNION ALL SELECT 'unallocated_entries', 6, (SELECT n FROM un)
UNION ALL SELECT 'entry_allocation_status', 7, (SELECT count(*) FROM known)
UNION ALL SELECT 'allocation_gaps', 8, (SELECT count(*) FROM known)
UNION ALL SELECT 'rule_coverage', 9, (SELECT n FROM rc)
