-- One row per entry of a known center and each of its ledger rows.
SELECT e.id AS cost_entry_id, e.incurred_on, e.vendor, e.category, e.amount_usd,
       c.name AS cost_center, p.cohort_code, p.program_name, a.allocated_amount, a.method
FROM cost_entries e
JOIN cost_centers c ON c.id = e.center_id
LEFT JOIN allocations a ON a.cost_entry_id = e.id
LEFT JOIN program_cohorts p ON p.id = a.cohort_id
