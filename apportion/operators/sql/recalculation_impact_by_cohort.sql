-- Per cohort and month, 2019-01-01 to 2026-06-30: ledger money now and after recalculation.
WITH ents AS (
  SELECT id, CAST(date_trunc('month', incurred_on) AS DATE) AS month FROM cost_entries
  WHERE incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
), stored AS (
  SELECT a.cohort_id, x.month, sum(a.allocated_amount) AS t
  FROM allocations a JOIN ents x ON x.id = a.cost_entry_id GROUP BY 1, 2
), fresh AS (
  SELECT r.cohort_id, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
         sum(CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2))) AS t
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
  WHERE e.incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
  GROUP BY 1, 2
)
SELECT coalesce(s.cohort_id, f.cohort_id) AS cohort_id, coalesce(s.month, f.month) AS month,
       CAST(coalesce(s.t, 0) AS DECIMAL(22,2)) AS ledger_total,
       CAST(coalesce(f.t, 0) AS DECIMAL(22,2)) AS recalculated_total,
       CAST(coalesce(f.t, 0) - coalesce(s.t, 0) AS DECIMAL(22,2)) AS delta
FROM stored s FULL JOIN fresh f ON f.cohort_id IS NOT DISTINCT FROM s.cohort_id AND f.month = s.month
