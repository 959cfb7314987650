-- Category spellings sharing a folded key with another spelling, with the key's most used spelling.
WITH s AS (
  SELECT lower(regexp_replace(regexp_replace(category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS category_key,
         category, count(*) AS entries, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_spend
  FROM cost_entries WHERE category IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, count(*) OVER (PARTITION BY category_key) AS spellings,
         first_value(category) OVER (PARTITION BY category_key ORDER BY entries DESC, category COLLATE C ASC) AS canonical
  FROM s
)
SELECT category_key, category, entries, total_spend, canonical FROM k WHERE spellings > 1
