-- Spend per center name and month.
SELECT c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       CAST(sum(e.amount_usd) AS DECIMAL(22,2)) AS total_spend
FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
GROUP BY 1, 2
ORDER BY month DESC, cost_center COLLATE C
