-- Centers after loading center_feed, without ids: stored rows plus one row per new name
-- (smallest owner, then notes), or nothing added when a kept row lacks a name or owner.
WITH kept AS (
  SELECT name, owner, notes FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY owner COLLATE C NULLS FIRST,
                                 notes COLLATE C NULLS FIRST) AS rn
    FROM center_feed f WHERE NOT EXISTS (SELECT 1 FROM cost_centers c WHERE c.name = f.name))
  WHERE rn = 1
)
SELECT name, owner, notes FROM cost_centers
UNION ALL
SELECT name, owner, notes FROM kept
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE name IS NULL OR owner IS NULL)
