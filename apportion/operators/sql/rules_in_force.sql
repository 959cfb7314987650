-- Rules in force on 2025-12-31, per center.
SELECT r.center_id, max(c.name) AS cost_center, count(*) AS rule_count,
       CAST(sum(r.percent) AS DECIMAL(15,2)) AS total_percent,
       list(DISTINCT r.cohort_id ORDER BY r.cohort_id) AS cohorts,
       CASE WHEN sum(r.percent) = 100 THEN 'balanced'
            WHEN sum(r.percent) < 100 THEN 'under' ELSE 'over' END AS status
FROM allocation_rules r LEFT JOIN cost_centers c ON c.id = r.center_id
WHERE r.effective_start <= DATE '2025-12-31'
  AND (r.effective_end IS NULL OR r.effective_end >= DATE '2025-12-31')
GROUP BY r.center_id
