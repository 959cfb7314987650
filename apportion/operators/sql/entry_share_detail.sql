-- Every (entry, cohort) pair that current rules give or the ledger holds: current share beside stored total.
WITH m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id, r.id AS rule_id, r.effective_start,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
), cur AS (
  SELECT cost_entry_id, cohort_id, allocated_amount AS current_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY cost_entry_id, cohort_id
                                 ORDER BY effective_start DESC, rule_id DESC) AS rn FROM m)
  WHERE rn = 1
), st AS (
  SELECT cost_entry_id, cohort_id, CAST(sum(allocated_amount) AS DECIMAL(22,2)) AS stored_total,
         count(*) AS stored_rows
  FROM allocations GROUP BY 1, 2
)
SELECT coalesce(c.cost_entry_id, s.cost_entry_id) AS cost_entry_id,
       coalesce(c.cohort_id, s.cohort_id) AS cohort_id,
       c.current_amount, s.stored_total, coalesce(s.stored_rows, 0) AS stored_rows
FROM cur c FULL JOIN st s ON s.cost_entry_id = c.cost_entry_id AND s.cohort_id = c.cohort_id
