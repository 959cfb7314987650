-- Rules the rule feed adds: resolved, one per new key (smallest percent, end, rationale), none if any resolved percent is out of range.
WITH resolved AS (
  SELECT f.*,
         (SELECT min(c.id) FROM cost_centers c WHERE c.name = f.center_name) AS center_id,
         (SELECT min(p.id) FROM program_cohorts p WHERE p.cohort_code = f.cohort_code) AS cohort_id
  FROM rule_feed f
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id, cohort_id, effective_start
                                 ORDER BY percent NULLS FIRST, effective_end NULLS FIRST, rationale NULLS FIRST) AS rn
    FROM resolved WHERE center_id IS NOT NULL AND cohort_id IS NOT NULL) x
  WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM allocation_rules r WHERE r.center_id = x.center_id
                    AND r.cohort_id = x.cohort_id AND r.effective_start = x.effective_start)
)
SELECT center_id, cohort_id, percent, effective_start, effective_end, rationale
FROM kept
WHERE NOT EXISTS (SELECT 1 FROM resolved WHERE center_id IS NOT NULL AND cohort_id IS NOT NULL
                  AND NOT (percent > 0 AND percent <= 100))
