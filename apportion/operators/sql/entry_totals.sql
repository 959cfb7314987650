-- Ledger total and row count per cost_entry_id.
SELECT cost_entry_id, CAST(sum(allocated_amount) AS DECIMAL(22,2)) AS allocated_total, count(*) AS row_count
FROM allocations GROUP BY cost_entry_id
