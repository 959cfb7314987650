-- Ledger money and rows per cohort inside and outside the cohort's term.
SELECT a.cohort_id, p.cohort_code,
       CAST(coalesce(sum(a.allocated_amount) FILTER (WHERE e.incurred_on >= p.start_date
            AND (p.end_date IS NULL OR e.incurred_on <= p.end_date)), 0) AS DECIMAL(22,2)) AS in_term_total,
       CAST(coalesce(sum(a.allocated_amount) FILTER (WHERE NOT (e.incurred_on >= p.start_date
            AND (p.end_date IS NULL OR e.incurred_on <= p.end_date))), 0) AS DECIMAL(22,2)) AS out_of_term_total,
       count(*) FILTER (WHERE e.incurred_on >= p.start_date AND (p.end_date IS NULL OR e.incurred_on <= p.end_date)) AS in_term_rows,
       count(*) FILTER (WHERE NOT (e.incurred_on >= p.start_date AND (p.end_date IS NULL OR e.incurred_on <= p.end_date))) AS out_of_term_rows
FROM allocations a
JOIN cost_entries e ON e.id = a.cost_entry_id
JOIN program_cohorts p ON p.id = a.cohort_id
GROUP BY a.cohort_id, p.cohort_code
