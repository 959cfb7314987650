-- Pairs matched by two or more rules, entries dated 2019-01-01 to 2026-06-30.
SELECT e.id AS cost_entry_id, r.cohort_id, count(*) AS rule_count
FROM cost_entries e
JOIN allocation_rules r
  ON r.center_id = e.center_id
 AND e.incurred_on >= r.effective_start
 AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
WHERE e.incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
GROUP BY e.id, r.cohort_id
HAVING count(*) > 1
