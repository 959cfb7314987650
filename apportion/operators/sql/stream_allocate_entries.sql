-- One share per (entry, cohort) over all entries: latest start wins, then highest rule id.
WITH m AS (
  SELECT e.id AS cost_entry_id, r.cohort_id, r.id AS rule_id, r.effective_start,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
)
SELECT cost_entry_id, cohort_id, allocated_amount, 'rule' AS method
FROM (SELECT *, row_number() OVER (PARTITION BY cost_entry_id, cohort_id
                                   ORDER BY effective_start DESC, rule_id DESC) AS rn FROM m)
WHERE rn = 1
