-- Entries whose matching rules total 100 percent but whose rounded shares miss the amount.
WITH m AS (
  SELECT e.id AS cost_entry_id, e.amount_usd, r.percent,
         CAST(round(e.amount_usd * r.percent * 0.01, 2) AS DECIMAL(12,2)) AS allocated_amount
  FROM cost_entries e
  JOIN allocation_rules r
    ON r.center_id = e.center_id
   AND e.incurred_on >= r.effective_start
   AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
), per AS (
  SELECT cost_entry_id, amount_usd, sum(percent) AS percent_total, sum(allocated_amount) AS shares_total
  FROM m GROUP BY 1, 2
)
SELECT cost_entry_id, amount_usd, CAST(shares_total AS DECIMAL(22,2)) AS shares_total,
       CAST(amount_usd - shares_total AS DECIMAL(22,2)) AS residual
FROM per WHERE percent_total = 100 AND shares_total <> amount_usd
