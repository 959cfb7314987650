-- Money per cohort and month as reported ten days after the month, and now.
WITH rows AS (
  SELECT p.cohort_code, p.program_name, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month, a.allocated_amount, a.created_at,
    CAST(a.created_at AS DATE) > last_day(e.incurred_on) + 10 AS late
  FROM allocations a
  JOIN cost_entries e ON e.id = a.cost_entry_id
  JOIN program_cohorts p ON p.id = a.cohort_id
)
SELECT cohort_code, program_name, month,
  CAST(coalesce(sum(allocated_amount) FILTER (NOT late), 0) AS DECIMAL(22,2)) AS reported_total,
  CAST(sum(allocated_amount) AS DECIMAL(22,2)) AS current_total,
  count(*) FILTER (late) AS late_rows,
  max(created_at) FILTER (late) AS last_change
FROM rows GROUP BY ALL
