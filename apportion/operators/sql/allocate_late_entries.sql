-- Missing shares of entries recorded after 2026-01-20 06:00 UTC.
WITH m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id, r.id AS rule_id, r.effective_start,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
  WHERE e.created_at > TIMESTAMPTZ '2026-01-20 06:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cost_entry_id, cohort_id
                               ORDER BY effective_start DESC, rule_id DESC) AS rn
  FROM m
)
SELECT cost_entry_id, cohort_id, allocated_amount, 'rule' AS method
FROM ranked b
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM allocations a
                  WHERE a.cost_entry_id = b.cost_entry_id AND a.cohort_id = b.cohort_id)
