-- allocation_gaps plus the exact percent allocated, computed on integer cents.
WITH t AS (
  SELECT e.id AS cost_entry_id, e.incurred_on, c.name AS cost_center, e.vendor, e.category, e.amount_usd,
         coalesce((SELECT sum(a.allocated_amount) FROM allocations a WHERE a.cost_entry_id = e.id), 0) AS total
  FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
), cents AS (
  SELECT *, CAST(round(total * 100) AS HUGEINT) AS tc, CAST(round(amount_usd * 100) AS HUGEINT) AS ac FROM t
)
SELECT cost_entry_id, incurred_on, cost_center, vendor, category, amount_usd,
       CAST(total AS DECIMAL(22,2)) AS allocated_total,
       CASE WHEN ac = 0 THEN CAST(0 AS DECIMAL(38,2))
            ELSE CAST(CAST(sign(tc) * sign(ac) * ((20000 * abs(tc) + abs(ac)) // (2 * abs(ac))) AS DECIMAL(38,0)) / 100
                      AS DECIMAL(38,2)) END AS allocation_percent,
       CAST(amount_usd - total AS DECIMAL(22,2)) AS unallocated_amount,
       CASE WHEN total = 0 THEN 'unallocated' WHEN total < amount_usd THEN 'under'
            WHEN total > amount_usd THEN 'over' ELSE 'balanced' END AS status
FROM cents
