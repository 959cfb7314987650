-- Each center's rule-set intervals (day-by-day brute force) with the totals of the adjacent interval before.
WITH valid AS (
  SELECT * FROM allocation_rules WHERE effective_end IS NULL OR effective_end >= effective_start
), span AS (
  SELECT center_id, min(effective_start) AS first_day,
         max(greatest(effective_start, coalesce(effective_end, effective_start))) + 1 AS last_day
  FROM valid GROUP BY center_id
), days AS (
  SELECT center_id, CAST(d AS DATE) AS day, last_day
  FROM span, generate_series(first_day, last_day, INTERVAL 1 DAY) AS g(d)
), per_day AS (
  SELECT d.center_id, d.day, d.last_day,
         string_agg(CAST(v.id AS VARCHAR), ',' ORDER BY v.id) AS rule_set,
         count(v.id) AS rule_count, sum(v.percent) AS total_percent
  FROM days d
  LEFT JOIN valid v
    ON v.center_id = d.center_id AND v.effective_start <= d.day
   AND (v.effective_end IS NULL OR d.day <= v.effective_end)
  GROUP BY d.center_id, d.day, d.last_day
), marked AS (
  SELECT *, CASE WHEN lag(rule_set) OVER w IS NOT DISTINCT FROM rule_set THEN 0 ELSE 1 END AS starts
  FROM per_day WINDOW w AS (PARTITION BY center_id ORDER BY day)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY center_id ORDER BY day) AS run FROM marked
), intervals AS (
  SELECT center_id, min(day) AS valid_from,
         CASE WHEN max(day) = max(last_day) THEN NULL ELSE max(day) END AS valid_to,
         CAST(max(rule_count) AS BIGINT) AS rule_count,
         CAST(max(total_percent) AS DECIMAL(15,2)) AS total_percent
  FROM runs WHERE rule_count > 0 GROUP BY center_id, run
), ordered AS (
  SELECT *, lag(valid_to) OVER (PARTITION BY center_id ORDER BY valid_from) AS prev_to,
         lag(rule_count) OVER (PARTITION BY center_id ORDER BY valid_from) AS prev_count,
         lag(total_percent) OVER (PARTITION BY center_id ORDER BY valid_from) AS prev_total
  FROM intervals
)
SELECT center_id, valid_from, valid_to, rule_count, total_percent,
       CASE WHEN prev_to + 1 = valid_from THEN prev_count END AS previous_rule_count,
       CASE WHEN prev_to + 1 = valid_from THEN prev_total END AS previous_total_percent
FROM ordered
