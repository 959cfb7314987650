-- Each cohort's money per month, and its part of all spend of that month.
WITH spend AS (
  SELECT CAST(date_trunc('month', incurred_on) AS DATE) AS month, CAST(sum(amount_usd) * 100 AS HUGEINT) AS spend
  FROM cost_entries GROUP BY 1
), direct AS (
  SELECT p.cohort_code, p.program_name, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month,
    CAST(sum(a.allocated_amount) * 100 AS HUGEINT) AS direct
  FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id JOIN program_cohorts p ON p.id = a.cohort_id
  GROUP BY 1, 2, 3
), totals AS (
  SELECT month, spend, coalesce((SELECT sum(direct) FROM direct d WHERE d.month = s.month), 0)::HUGEINT AS whole FROM spend s
), parts AS (
  SELECT *, (spend * direct) // whole - CASE WHEN (spend * direct) % whole < 0 THEN 1 ELSE 0 END AS part
  FROM direct JOIN totals USING (month) WHERE whole > 0
), placed AS (
  SELECT *, spend - sum(part) OVER (PARTITION BY month) AS missing,
    row_number() OVER (PARTITION BY month ORDER BY spend * direct - part * whole DESC, cohort_code COLLATE C, program_name COLLATE C) AS place
  FROM parts
), result AS (
  SELECT cohort_code, program_name, month, direct, part + CASE WHEN place <= missing THEN 1 ELSE 0 END AS full_cost FROM placed
  UNION ALL
  SELECT cohort_code, program_name, month, direct, direct FROM direct JOIN totals USING (month) WHERE whole <= 0
  UNION ALL
  SELECT NULL, NULL, month, 0, spend - whole FROM totals WHERE whole <= 0
)
SELECT cohort_code, program_name, month, CAST(direct AS DECIMAL(24,2)) * 0.01 AS direct_total, CAST(full_cost AS DECIMAL(24,2)) * 0.01 AS full_total
FROM result
