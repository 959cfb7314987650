-- Batches holding a bad resolved line.
WITH lines AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM cost_centers c WHERE c.name = f.center_name) AS resolved
  FROM entry_feed f
), flagged AS (
  SELECT batch_id,
         resolved AND (incurred_on IS NULL OR vendor IS NULL OR category IS NULL OR amount_usd IS NULL) AS has_null,
         resolved AND coalesce(amount_usd < 0, false) AS is_negative
  FROM lines
)
SELECT batch_id, count(*) AS lines,
       count(*) FILTER (WHERE has_null OR is_negative) AS bad_lines,
       count(*) FILTER (WHERE has_null) AS null_lines,
       count(*) FILTER (WHERE is_negative) AS negative_lines
FROM flagged GROUP BY batch_id
HAVING count(*) FILTER (WHERE has_null OR is_negative) > 0
