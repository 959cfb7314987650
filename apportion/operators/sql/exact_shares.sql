WITH shares AS (
  SELECT e.id AS cost_entry_id, r.id AS rule_id, r.cohort_id, e.amount_usd, r.percent,
    (abs(e.amount_usd) * 100)::HUGEINT * (r.percent * 100)::HUGEINT AS raw
  FROM cost_entries e JOIN allocation_rules r ON r.center_id = e.center_id
    AND r.effective_start <= e.incurred_on AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY cost_entry_id ORDER BY raw % 10000 DESC, rule_id) AS place,
    (sum(raw) OVER (PARTITION BY cost_entry_id) + 5000) // 10000 - sum(raw // 10000) OVER (PARTITION BY cost_entry_id) AS missing
  FROM shares
)
SELECT cost_entry_id, rule_id, cohort_id,
  round(amount_usd::DECIMAL(18,2) * percent * 0.01, 2)::DECIMAL(12,2) AS allocated_amount,
  (sign(amount_usd) * (raw // 10000 + CASE WHEN place <= missing THEN 1 ELSE 0 END) * 0.01)::DECIMAL(12,2) AS exact_amount
FROM placed
