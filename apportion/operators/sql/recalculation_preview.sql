-- Per center name and month, 2019-01-01 to 2026-06-30: ledger now, after recalculation, conflicts.
WITH ents AS (
  SELECT e.id, c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month
  FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
  WHERE e.incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
), m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
  WHERE e.incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
), led AS (
  SELECT cost_entry_id, sum(allocated_amount) AS t FROM allocations GROUP BY 1
), fresh AS (
  SELECT cost_entry_id, sum(allocated_amount) AS t FROM m GROUP BY 1
), conf AS (
  SELECT cost_entry_id, count(*) AS n FROM (
    SELECT cost_entry_id, cohort_id FROM m GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1
), grouped AS (
  SELECT x.cost_center, x.month,
         CAST(coalesce(sum(l.t), 0) AS DECIMAL(22,2)) AS ledger_total,
         CAST(coalesce(sum(f.t), 0) AS DECIMAL(22,2)) AS recalculated_total,
         CAST(coalesce(sum(k.n), 0) AS BIGINT) AS conflict_pairs
  FROM ents x
  LEFT JOIN led l ON l.cost_entry_id = x.id
  LEFT JOIN fresh f ON f.cost_entry_id = x.id
  LEFT JOIN conf k ON k.cost_entry_id = x.id
  GROUP BY 1, 2
)
SELECT cost_center, month, ledger_total, recalculated_total,
       CAST(recalculated_total - ledger_total AS DECIMAL(22,2)) AS delta, conflict_pairs
FROM grouped
