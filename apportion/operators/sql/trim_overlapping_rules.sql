WITH valid AS (
  SELECT * FROM allocation_rules WHERE effective_end IS NULL OR effective_end >= effective_start
), cuts AS (
  SELECT center_id, cohort_id, effective_start AS day FROM valid
  UNION
  SELECT center_id, cohort_id, effective_end + 1 FROM valid WHERE effective_end IS NOT NULL
), winners AS (
  SELECT c.center_id, c.cohort_id, c.day, arg_max(v.id, (v.effective_start, v.id)) AS rule_id
  FROM cuts c
  LEFT JOIN valid v ON v.center_id = c.center_id AND v.cohort_id = c.cohort_id
    AND v.effective_start <= c.day AND (v.effective_end IS NULL OR c.day <= v.effective_end)
  GROUP BY ALL
), marked AS (
  SELECT *, lag(rule_id) OVER (PARTITION BY center_id, cohort_id ORDER BY day) AS before FROM winners
), runs AS (
  SELECT *, lead(day) OVER (PARTITION BY center_id, cohort_id ORDER BY day) AS until
  FROM marked WHERE rule_id IS DISTINCT FROM before
)
SELECT r.rule_id, r.center_id, r.cohort_id, v.percent, r.day AS effective_start, r.until - 1 AS effective_end
FROM runs r JOIN valid v ON v.id = r.rule_id
