-- Resolved lines of batches without a bad line, as they would be appended.
WITH resolved AS (
  SELECT f.*, (SELECT min(c.id) FROM cost_centers c WHERE c.name = f.center_name) AS center_id
  FROM entry_feed f
), bad AS (
  SELECT DISTINCT batch_id FROM resolved
  WHERE center_id IS NOT NULL
    AND (incurred_on IS NULL OR vendor IS NULL OR category IS NULL OR amount_usd IS NULL OR amount_usd < 0)
)
SELECT batch_id, line_no, center_id, incurred_on, vendor, category, amount_usd, description
FROM resolved
WHERE center_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM bad)
