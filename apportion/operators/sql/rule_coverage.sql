-- Per center name and exact window: percent total, rule count, status.
SELECT c.name AS cost_center, r.effective_start, r.effective_end,
       CAST(sum(r.percent) AS DECIMAL(15,2)) AS total_percent, count(*) AS rule_count,
       CASE WHEN sum(r.percent) = 100 THEN 'balanced' WHEN sum(r.percent) < 100 THEN 'under' ELSE 'over' END AS status
FROM allocation_rules r JOIN cost_centers c ON c.id = r.center_id
GROUP BY c.name, r.effective_start, r.effective_end
ORDER BY r.effective_start DESC, c.name COLLATE C, r.effective_end NULLS LAST
