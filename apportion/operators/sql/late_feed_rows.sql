-- Lines received more than 10 days after the end of their expense month (UTC dates).
WITH x AS (
  SELECT batch_id, line_no, center_name, incurred_on,
         CAST(date_trunc('month', incurred_on) AS DATE) AS month, received_at,
         CAST(date_diff('day', last_day(incurred_on), CAST(timezone('UTC', received_at) AS DATE)) - 10 AS INTEGER) AS days_late
  FROM entry_feed
)
SELECT * FROM x WHERE days_late >= 1
