-- cohort_monthly with each cohort's running total.
WITH monthly AS (
  SELECT p.cohort_code, p.program_name, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
         CAST(sum(a.allocated_amount) AS DECIMAL(22,2)) AS allocated_total
  FROM allocations a
  JOIN cost_entries e ON e.id = a.cost_entry_id
  JOIN program_cohorts p ON p.id = a.cohort_id
  GROUP BY 1, 2, 3
)
SELECT m.*, (SELECT CAST(sum(x.allocated_total) AS DECIMAL(32,2)) FROM monthly x
             WHERE x.cohort_code = m.cohort_code AND x.program_name = m.program_name
               AND x.month <= m.month) AS cumulative_total
FROM monthly m
