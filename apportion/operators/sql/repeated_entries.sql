-- Entries equal in all but id and created_at, loaded two or more times.
SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids,
       center_id, incurred_on, amount_usd
FROM cost_entries
GROUP BY center_id, incurred_on, vendor, category, amount_usd, description
HAVING count(*) >= 2
