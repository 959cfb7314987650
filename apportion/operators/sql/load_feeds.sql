-- Table counts after loading the four feeds in order, names resolving against earlier loads.
WITH new_centers AS (
  SELECT name, min(owner) AS owner FROM center_feed f
  WHERE NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.name = f.name)
  GROUP BY name
), centers_rejected AS (
  SELECT count(*) > 0 AS r FROM (
    SELECT name, (SELECT owner FROM center_feed g WHERE g.name IS NOT DISTINCT FROM f.name
                  ORDER BY owner NULLS FIRST LIMIT 1) AS owner
    FROM (SELECT DISTINCT name FROM center_feed) f
    WHERE NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.name = f.name)) k
  WHERE name IS NULL OR owner IS NULL
), added_centers AS (
  SELECT name FROM new_centers WHERE NOT (SELECT r FROM centers_rejected)
), cohort_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_code ORDER BY program_name NULLS FIRST, region NULLS FIRST,
                                 start_date NULLS FIRST, end_date NULLS FIRST) AS rn
    FROM cohort_feed f WHERE NOT EXISTS (SELECT 1 FROM program_cohorts p WHERE p.cohort_code = f.cohort_code)) x
  WHERE rn = 1
), added_cohorts AS (
  SELECT cohort_code FROM cohort_kept
  WHERE NOT EXISTS (SELECT 1 FROM cohort_kept WHERE cohort_code IS NULL OR program_name IS NULL
                    OR region IS NULL OR start_date IS NULL)
), center_names AS (
  SELECT name, CAST(min(id) AS VARCHAR) AS center_key FROM cost_centers GROUP BY name
  UNION ALL SELECT name, 'new:' || name FROM added_centers
), cohort_codes AS (
  SELECT cohort_code, CAST(min(id) AS VARCHAR) AS cohort_key FROM program_cohorts GROUP BY cohort_code
  UNION ALL SELECT cohort_code, 'new:' || cohort_code FROM added_cohorts
), lines AS (
  SELECT f.*, n.center_key FROM entry_feed f LEFT JOIN center_names n ON n.name = f.center_name
), bad AS (
  SELECT DISTINCT batch_id FROM lines WHERE center_key IS NOT NULL
    AND (incurred_on IS NULL OR vendor IS NULL OR category IS NULL OR amount_usd IS NULL OR amount_usd < 0)
), added_entries AS (
  SELECT count(*) AS n FROM lines WHERE center_key IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM bad)
), rules_resolved AS (
  SELECT f.*, n.center_key, k.cohort_key FROM rule_feed f
  JOIN center_names n ON n.name = f.center_name JOIN cohort_codes k ON k.cohort_code = f.cohort_code
), rules_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY center_key, cohort_key, effective_start
                                 ORDER BY percent NULLS FIRST, effective_end NULLS FIRST, rationale NULLS FIRST) AS rn
    FROM rules_resolved) x
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM allocation_rules r
    WHERE CAST(r.center_id AS VARCHAR) = x.center_key AND CAST(r.cohort_id AS VARCHAR) = x.cohort_key
      AND r.effective_start = x.effective_start)
), added_rules AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM rules_kept WHERE NOT (percent > 0 AND percent <= 100)) THEN 0
              ELSE (SELECT count(*) FROM rules_kept) END AS n
), counts AS (
  SELECT 'cost_centers' AS table_name, (SELECT count(*) FROM cost_centers) AS rows_before,
         (SELECT count(*) FROM added_centers) AS rows_added
  UNION ALL SELECT 'program_cohorts', (SELECT count(*) FROM program_cohorts), (SELECT count(*) FROM added_cohorts)
  UNION ALL SELECT 'cost_entries', (SELECT count(*) FROM cost_entries), (SELECT n FROM added_entries)
  UNION ALL SELECT 'allocation_rules', (SELECT count(*) FROM allocation_rules), (SELECT n FROM added_rules)
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_added AS BIGINT) AS rows_added,
       CAST(rows_before + rows_added AS BIGINT) AS rows_after
FROM counts
