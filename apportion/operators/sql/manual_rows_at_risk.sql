-- Hand-made ledger rows of entries dated 2019-01-01 to 2026-06-30.
SELECT a.id AS ledger_id, a.cost_entry_id, a.cohort_id, e.incurred_on, a.allocated_amount, a.method
FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id
WHERE a.method IS DISTINCT FROM 'rule'
  AND e.incurred_on BETWEEN DATE '2019-01-01' AND DATE '2026-06-30'
