-- Every pair of rules of one center and cohort whose windows share a day (brute force).
SELECT a.center_id, a.cohort_id, a.id AS rule_id, b.id AS other_rule_id,
       greatest(a.effective_start, b.effective_start) AS overlap_start,
       CASE WHEN a.effective_end IS NULL THEN b.effective_end
            WHEN b.effective_end IS NULL THEN a.effective_end
            ELSE least(a.effective_end, b.effective_end) END AS overlap_end
FROM allocation_rules a
JOIN allocation_rules b
  ON a.center_id = b.center_id AND a.cohort_id = b.cohort_id AND a.id < b.id
WHERE (a.effective_end IS NULL OR a.effective_end >= a.effective_start)
  AND (b.effective_end IS NULL OR b.effective_end >= b.effective_start)
  AND greatest(a.effective_start, b.effective_start)
      <= coalesce(CASE WHEN a.effective_end IS NULL THEN b.effective_end
                       WHEN b.effective_end IS NULL THEN a.effective_end
                       ELSE least(a.effective_end, b.effective_end) END, DATE '9999-12-31')
