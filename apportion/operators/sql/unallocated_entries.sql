-- Entries of known centers without any ledger row.
SELECT e.id AS cost_entry_id, e.incurred_on, e.vendor, e.category, e.amount_usd,
       c.name AS cost_center, e.description
FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
WHERE NOT EXISTS (SELECT 1 FROM allocations a WHERE a.cost_entry_id = e.id)
