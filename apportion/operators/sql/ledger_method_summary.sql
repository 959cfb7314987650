-- Ledger rows, money and distinct entries per method and entry month.
SELECT a.method, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       count(*) AS ledger_rows, CAST(sum(a.allocated_amount) AS DECIMAL(22,2)) AS allocated_total,
       count(DISTINCT a.cost_entry_id) AS entries
FROM allocations a LEFT JOIN cost_entries e ON e.id = a.cost_entry_id
GROUP BY 1, 2
