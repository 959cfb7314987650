-- Per entry of a known center: allocated total, gap and status.
WITH t AS (
  SELECT e.id AS cost_entry_id, e.incurred_on, e.vendor, e.category, e.amount_usd, c.name AS cost_center,
         coalesce((SELECT sum(a.allocated_amount) FROM allocations a WHERE a.cost_entry_id = e.id), 0) AS total
  FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
)
SELECT cost_entry_id, incurred_on, vendor, category, amount_usd, cost_center,
       CAST(total AS DECIMAL(22,2)) AS allocated_total,
       CAST(amount_usd - total AS DECIMAL(22,2)) AS allocation_gap,
       CASE WHEN total = 0 THEN 'unallocated' WHEN total < amount_usd THEN 'under'
            WHEN total > amount_usd THEN 'over' ELSE 'balanced' END AS status
FROM t
