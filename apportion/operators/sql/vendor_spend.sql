-- Spend per vendor with spellings that differ only in case or blanks taken together.
WITH e AS (
  SELECT lower(regexp_replace(regexp_replace(vendor, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS vendor_key,
         vendor, amount_usd
  FROM cost_entries
)
SELECT vendor_key, count(DISTINCT vendor) + max(CASE WHEN vendor IS NULL THEN 1 ELSE 0 END) AS spellings,
       min(vendor) AS first_spelling, count(*) AS entries,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_spend
FROM e GROUP BY vendor_key
