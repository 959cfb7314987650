-- Money and ledger rows per cohort code, center name and month.
SELECT p.cohort_code, c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       CAST(sum(a.allocated_amount) AS DECIMAL(22,2)) AS allocated_total, count(*) AS ledger_rows
FROM allocations a
JOIN cost_entries e ON e.id = a.cost_entry_id
JOIN cost_centers c ON c.id = e.center_id
JOIN program_cohorts p ON p.id = a.cohort_id
GROUP BY 1, 2, 3
