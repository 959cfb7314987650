-- Stale rule rows per entry month: count, stored total, current total and drift.
WITH m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id, r.id AS rule_id, r.effective_start,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cost_entry_id, cohort_id
                                              ORDER BY effective_start DESC, rule_id DESC) AS rn FROM m)
  WHERE rn = 1
), stale AS (
  SELECT a.cost_entry_id, a.allocated_amount, b.allocated_amount AS current_amount
  FROM allocations a
  LEFT JOIN best b ON b.cost_entry_id = a.cost_entry_id AND b.cohort_id = a.cohort_id
  WHERE a.method = 'rule'
    AND EXISTS (SELECT 1 FROM cost_entries e WHERE e.id = a.cost_entry_id)
    AND (b.allocated_amount IS NULL OR b.allocated_amount <> a.allocated_amount)
)
SELECT CAST(date_trunc('month', e.incurred_on) AS DATE) AS month, count(*) AS stale_rows,
       CAST(sum(s.allocated_amount) AS DECIMAL(22,2)) AS stored_total,
       CAST(coalesce(sum(s.current_amount), 0) AS DECIMAL(22,2)) AS current_total,
       CAST(coalesce(sum(s.current_amount), 0) - sum(s.allocated_amount) AS DECIMAL(22,2)) AS drift
FROM stale s JOIN cost_entries e ON e.id = s.cost_entry_id
GROUP BY 1
