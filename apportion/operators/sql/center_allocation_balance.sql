-- Spend, allocated money (each entry's ledger total) and gap per center name and month.
WITH totals AS (SELECT cost_entry_id, sum(allocated_amount) AS t FROM allocations GROUP BY 1)
SELECT c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       CAST(sum(e.amount_usd) AS DECIMAL(22,2)) AS total_spend,
       CAST(sum(coalesce(t.t, 0)) AS DECIMAL(22,2)) AS allocated_total,
       CAST(sum(e.amount_usd) - sum(coalesce(t.t, 0)) AS DECIMAL(22,2)) AS allocation_gap
FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
LEFT JOIN totals t ON t.cost_entry_id = e.id
GROUP BY 1, 2
ORDER BY month DESC, cost_center COLLATE C
