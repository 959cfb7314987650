-- Amounts whose ratio to the upper quartile exceeds the squared ratio of the quartiles.
WITH entries AS (
  SELECT id, amount_usd, trim(regexp_replace(lower(category), ' +', ' ', 'g')) AS category_key, CAST(amount_usd * 100 AS HUGEINT) AS cents
  FROM cost_entries WHERE amount_usd > 0
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY category_key ORDER BY cents) AS upto, count(*) OVER (PARTITION BY category_key) AS n FROM entries
), quartiles AS (
  SELECT category_key, min(cents) FILTER (4 * upto >= n) AS q1, min(cents) FILTER (4 * upto >= 3 * n) AS q3 FROM ranked GROUP BY 1
)
SELECT e.id AS cost_entry_id, e.category_key, e.amount_usd, CAST(q1 AS DECIMAL(14,2)) * 0.01 AS q1, CAST(q3 AS DECIMAL(14,2)) * 0.01 AS q3
FROM entries e JOIN quartiles q ON q.category_key IS NOT DISTINCT FROM e.category_key
WHERE cents * q1 * q1 > q3 * q3 * q3
