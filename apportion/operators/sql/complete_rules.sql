-- A split that totals 100 for every day of a center, worked out day by day.
WITH valid AS (
  SELECT * FROM allocation_rules WHERE effective_end IS NULL OR effective_end >= effective_start
), bounds AS (
  -- Nothing changes after the last day named by any rule.
  SELECT max(greatest(effective_start, coalesce(effective_end, effective_start))) + 2 AS horizon FROM valid
), starts AS (
  SELECT center_id, least(min(effective_start), (SELECT min(incurred_on) FROM cost_entries e WHERE e.center_id = v.center_id)) AS first_day
  FROM valid v GROUP BY center_id
), days AS (
  SELECT center_id, CAST(unnest(generate_series(first_day, horizon, INTERVAL 1 DAY)) AS DATE) AS day FROM starts, bounds
), winners AS (
  SELECT d.center_id, d.day, v.cohort_id, arg_max(v.percent, (v.effective_start, v.id)) AS percent
  FROM days d JOIN valid v ON v.center_id = d.center_id AND v.effective_start <= d.day AND (v.effective_end IS NULL OR d.day <= v.effective_end)
  GROUP BY ALL
), splits AS (
  SELECT center_id, day, cohort_id, CAST(percent * 100 AS BIGINT) AS share, sum(CAST(percent * 100 AS BIGINT)) OVER (PARTITION BY center_id, day) AS total
  FROM winners WHERE percent > 0
), parts AS (
  SELECT *, share * 10000 // total AS part,
    row_number() OVER (PARTITION BY center_id, day ORDER BY share * 10000 % total DESC, cohort_id) AS place
  FROM splits
), scaled AS (
  SELECT *, part + CASE WHEN place <= 10000 - sum(part) OVER (PARTITION BY center_id, day) THEN 1 ELSE 0 END AS scaled FROM parts
), usable AS (
  SELECT DISTINCT center_id, day AS used FROM splits
), filled AS (
  SELECT d.center_id, d.day, coalesce(max(used) OVER (PARTITION BY d.center_id ORDER BY d.day), min(used) OVER (PARTITION BY d.center_id)) AS used
  FROM days d LEFT JOIN usable u ON u.center_id = d.center_id AND u.used = d.day
), daily AS (
  SELECT f.center_id, s.cohort_id, s.scaled, f.day,
    f.day - CAST(row_number() OVER (PARTITION BY f.center_id, s.cohort_id, s.scaled ORDER BY f.day) AS INTEGER) AS run
  FROM filled f JOIN scaled s ON s.center_id = f.center_id AND s.day = f.used WHERE s.scaled > 0
)
SELECT center_id, cohort_id, CAST(scaled * 0.01 AS DECIMAL(5,2)) AS percent, min(day) AS effective_start,
  CASE WHEN max(day) < (SELECT horizon FROM bounds) THEN max(day) END AS effective_end
FROM daily GROUP BY center_id, cohort_id, scaled, run
