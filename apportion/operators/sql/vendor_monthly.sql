-- Spend and entry rows per folded vendor key and expense month.
SELECT lower(regexp_replace(regexp_replace(vendor, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS vendor_key,
       CAST(date_trunc('month', incurred_on) AS DATE) AS month,
       count(*) AS entries, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_spend
FROM cost_entries GROUP BY 1, 2
