-- Spend recorded by June 2026 per center and month, and what to expect in the end.
WITH entries AS (
  SELECT c.name AS cost_center, CAST(date_trunc('month', e.incurred_on) AS DATE) AS month, e.amount_usd,
    greatest(date_diff('month', e.incurred_on, CAST(e.created_at AS DATE)), 0) AS age
  FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
  WHERE e.incurred_on <= DATE '2026-06-30' AND CAST(e.created_at AS DATE) <= DATE '2026-06-30'
), months AS (
  SELECT DISTINCT month, date_diff('month', month, DATE '2026-06-01') AS distance FROM entries
), grid AS (
  SELECT month, distance, unnest(range(0, distance + 1)) AS k FROM months
), monthly AS (
  SELECT month, age, sum(amount_usd) AS amount FROM entries GROUP BY ALL
), known AS (
  SELECT g.month, g.k, coalesce(sum(m.amount), 0)::DOUBLE AS total
  FROM grid g LEFT JOIN monthly m ON m.month = g.month AND m.age <= g.k GROUP BY ALL
), factors AS (
  SELECT a.k, coalesce(median(b.total / a.total) FILTER (a.total > 0), 1) AS factor
  FROM known a JOIN known b ON b.month = a.month AND b.k = a.k + 1 GROUP BY a.k
), growth AS (
  SELECT month, coalesce((SELECT product(factor) FROM factors WHERE k >= distance), 1) AS growth FROM months
)
SELECT cost_center, month, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS recorded_total,
  round(any_value(growth), 9) AS growth, round(sum(amount_usd)::DOUBLE * any_value(growth), 4) AS expected_total
FROM entries JOIN growth USING (month) GROUP BY cost_center, month
