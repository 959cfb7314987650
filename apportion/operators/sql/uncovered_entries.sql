-- Entries no rule of their center covers on their date.
SELECT e.id AS cost_entry_id, e.center_id, e.incurred_on, e.amount_usd,
       EXISTS (SELECT 1 FROM allocations a WHERE a.cost_entry_id = e.id) AS has_ledger_rows
FROM cost_entries e
WHERE NOT EXISTS (
  SELECT 1 FROM allocation_rules r
  WHERE r.center_id = e.center_id AND r.effective_start <= e.incurred_on
    AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end))
