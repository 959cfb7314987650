WITH lines AS (
  SELECT center_name, 1 AS entry_line, 0 AS rule_line, coalesce(amount_usd, 0) AS amount FROM entry_feed
  UNION ALL
  SELECT center_name, 0, 1, 0 FROM rule_feed
), unknown AS (
  SELECT center_name, sum(entry_line)::BIGINT AS entry_lines, sum(rule_line)::BIGINT AS rule_lines, sum(amount)::DECIMAL(22,2) AS amount_total,
    lower(regexp_replace(regexp_replace(center_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS folded
  FROM lines
  WHERE center_name IS NOT NULL AND center_name NOT IN (SELECT name FROM cost_centers WHERE name IS NOT NULL)
  GROUP BY center_name
), known AS (
  SELECT DISTINCT name, lower(regexp_replace(regexp_replace(name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS folded
  FROM cost_centers WHERE name IS NOT NULL
), pairs AS (
  SELECT u.center_name, k.name, levenshtein(u.folded, k.folded) AS distance
  FROM unknown u, known k
), best AS (
  SELECT * FROM pairs WHERE distance <= 2
  QUALIFY distance = min(distance) OVER (PARTITION BY center_name)
)
SELECT u.center_name, b.name AS suggested_name, b.distance::INT AS distance, u.entry_lines, u.rule_lines, u.amount_total
FROM unknown u LEFT JOIN best b USING (center_name)
