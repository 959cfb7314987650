-- Spend counted once per ledger row (once without rows), allocated money and variance.
SELECT c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       CAST(sum(e.amount_usd) AS DECIMAL(22,2)) AS total_spend,
       CAST(coalesce(sum(a.allocated_amount), 0) AS DECIMAL(22,2)) AS allocated_total,
       CAST(sum(e.amount_usd) - coalesce(sum(a.allocated_amount), 0) AS DECIMAL(22,2)) AS variance_amount
FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
LEFT JOIN allocations a ON a.cost_entry_id = e.id
GROUP BY 1, 2
ORDER BY month DESC, cost_center COLLATE C
