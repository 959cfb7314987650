-- Money per cohort, expense category and month.
SELECT p.cohort_code, p.program_name, e.category, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
       CAST(sum(a.allocated_amount) AS DECIMAL(22,2)) AS allocated_total
FROM allocations a
JOIN cost_entries e ON e.id = a.cost_entry_id
JOIN program_cohorts p ON p.id = a.cohort_id
GROUP BY 1, 2, 3, 4
ORDER BY month DESC, p.cohort_code COLLATE C, e.category COLLATE C NULLS FIRST
