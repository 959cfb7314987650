-- Entry feed lines whose center name is null or matches no center.
SELECT f.batch_id, f.line_no, f.center_name, f.incurred_on, f.amount_usd,
       CASE WHEN f.center_name IS NULL THEN 'null_name' ELSE 'unknown_name' END AS reason
FROM entry_feed f
WHERE f.center_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.name = f.center_name)
