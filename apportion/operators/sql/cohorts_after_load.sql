-- Cohorts after loading cohort_feed, without ids: stored rows plus one row per new code
-- (smallest program, region, start, end), or nothing added when a kept row lacks a required value.
WITH kept AS (
  SELECT cohort_code, program_name, region, start_date, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_code ORDER BY program_name COLLATE C NULLS FIRST,
                                 region COLLATE C NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST) AS rn
    FROM cohort_feed f WHERE NOT EXISTS (SELECT 1 FROM program_cohorts p WHERE p.cohort_code = f.cohort_code))
  WHERE rn = 1
)
SELECT cohort_code, program_name, region, start_date, end_date FROM program_cohorts
UNION ALL
SELECT * FROM kept
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE cohort_code IS NULL OR program_name IS NULL
                  OR region IS NULL OR start_date IS NULL)
