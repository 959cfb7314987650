-- Entries and money per expense month and allocation status.
WITH t AS (
  SELECT e.incurred_on, e.amount_usd,
         coalesce((SELECT sum(a.allocated_amount) FROM allocations a WHERE a.cost_entry_id = e.id), 0) AS total
  FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
)
SELECT CAST(date_trunc('month', incurred_on) AS DATE) AS month,
       CASE WHEN total = 0 THEN 'unallocated' WHEN total < amount_usd THEN 'under'
            WHEN total > amount_usd THEN 'over' ELSE 'balanced' END AS status,
       count(*) AS entries,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS amount_total,
       CAST(sum(total) AS DECIMAL(22,2)) AS allocated_total,
       CAST(sum(amount_usd - total) AS DECIMAL(22,2)) AS gap_total
FROM t GROUP BY 1, 2
