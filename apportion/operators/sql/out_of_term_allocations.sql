-- Ledger rows charging a cohort for an expense dated outside the cohort's term.
SELECT a.id AS ledger_id, a.cost_entry_id, a.cohort_id, p.cohort_code, e.incurred_on,
       p.start_date, p.end_date, a.allocated_amount
FROM allocations a
JOIN cost_entries e ON e.id = a.cost_entry_id
JOIN program_cohorts p ON p.id = a.cohort_id
WHERE e.incurred_on < p.start_date OR (p.end_date IS NOT NULL AND e.incurred_on > p.end_date)
