-- Entries recorded after 2026-01-20 06:00 UTC, per expense month, with UTC recording dates.
SELECT CAST(date_trunc('month', incurred_on) AS DATE) AS month, count(*) AS entries,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS amount_total,
       CAST(timezone('UTC', min(created_at)) AS DATE) AS first_recorded_on,
       CAST(timezone('UTC', max(created_at)) AS DATE) AS last_recorded_on
FROM cost_entries WHERE created_at > TIMESTAMPTZ '2026-01-20 06:00:00+00'
GROUP BY 1
