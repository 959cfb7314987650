WITH firsts AS (
  SELECT min(id) AS id, center_id, incurred_on, vendor, amount_usd
  FROM cost_entries
  GROUP BY center_id, incurred_on, vendor, category, amount_usd, description
), payments AS (
  SELECT *, lower(regexp_replace(regexp_replace(vendor, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+', ' ', 'g')) AS payee
  FROM firsts WHERE vendor IS NOT NULL AND amount_usd <> 0
), ordered AS (
  SELECT *, lag(id) OVER w AS earlier_id, lag(incurred_on) OVER w AS earlier_on, lag(center_id) OVER w AS earlier_center
  FROM payments WINDOW w AS (PARTITION BY payee, amount_usd ORDER BY incurred_on, id)
)
SELECT id AS entry_id, earlier_id, (incurred_on - earlier_on)::INT AS days_apart, amount_usd,
  center_id IS NOT DISTINCT FROM earlier_center AS same_center
FROM ordered WHERE incurred_on - earlier_on <= 7
