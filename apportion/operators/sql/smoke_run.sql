-- Extend, then recalculate, the ledger for 2025-08-01 to 2025-10-31, and count the audit reports.
WITH m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id, r.id AS rule_id, r.effective_start,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
  WHERE e.incurred_on BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cost_entry_id, cohort_id
                                              ORDER BY effective_start DESC, rule_id DESC) AS rn FROM m)
  WHERE rn = 1
), pend AS (
  SELECT b.cost_entry_id, b.cohort_id, b.allocated_amount FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM allocations a WHERE a.cost_entry_id = b.cost_entry_id AND a.cohort_id = b.cohort_id)
), l1 AS (
  SELECT cost_entry_id, cohort_id, allocated_amount FROM allocations
  UNION ALL SELECT cost_entry_id, cohort_id, allocated_amount FROM pend
), in_range AS (
  SELECT id FROM cost_entries WHERE incurred_on BETWEEN DATE '2025-08-01' AND DATE '2025-10-31'
), deleted AS (
  SELECT * FROM l1 WHERE cost_entry_id IN (SELECT id FROM in_range)
), l2 AS (
  SELECT * FROM l1 WHERE cost_entry_id NOT IN (SELECT id FROM in_range)
  UNION ALL SELECT cost_entry_id, cohort_id, allocated_amount FROM m
), known AS (
  SELECT e.*, c.name AS cost_center FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
)
SELECT 'cost_centers' AS measure, 1 AS position, (SELECT count(*) FROM cost_centers) AS row_count
UNION ALL SELECT 'cohorts', 2, (SELECT count(*) FROM program_cohorts)
UNION ALL SELECT 'inserted_allocations', 3, (SELECT count(*) FROM pend)
UNION ALL SELECT 'allocations', 4, (SELECT count(*) FROM l1)
UNION ALL SELECT 'deleted_count', 5, (SELECT count(*) FROM deleted)
UNION ALL SELECT 'inserted_count', 6, (SELECT count(*) FROM m)
UNION ALL SELECT 'allocation_gap_rows', 7, (SELECT count(*) FROM known)
UNION ALL SELECT 'rule_coverage_rows', 8, (SELECT count(*) FROM (
  SELECT DISTINCT c.name, r.effective_start, r.effective_end FROM allocation_rules r JOIN cost_centers c ON c.id = r.center_id))
UNION ALL SELECT 'center_balance_rows', 9, (SELECT count(*) FROM (SELECT DISTINCT cost_center, date_trunc('month', incurred_on) FROM known))
UNION ALL SELECT 'entry_status_rows', 10, (SELECT count(*) FROM known)
UNION ALL SELECT 'variance_rows', 11, (SELECT count(*) FROM (SELECT DISTINCT cost_center, date_trunc('month', incurred_on) FROM known))
UNION ALL SELECT 'cohort_category_rows', 12, (SELECT count(*) FROM (
  SELECT DISTINCT p.cohort_code, p.program_name, e.category, date_trunc('month', e.incurred_on)
  FROM l2 JOIN cost_entries e ON e.id = l2.cost_entry_id JOIN program_cohorts p ON p.id = l2.cohort_id))
