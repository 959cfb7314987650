WITH best AS (
  SELECT e.id AS cost_entry_id, r.cohort_id,
    arg_max(round(e.amount_usd::DECIMAL(18,2) * r.percent * 0.01, 2)::DECIMAL(12,2), (r.effective_start, r.id)) AS allocated_amount
  FROM cost_entries e JOIN allocation_rules r ON r.center_id = e.center_id
    AND r.effective_start <= e.incurred_on AND (r.effective_end IS NULL OR e.incurred_on <= r.effective_end)
  GROUP BY ALL
), after AS (
  SELECT cost_entry_id, cohort_id, allocated_amount, method FROM allocations
  WHERE method IS DISTINCT FROM 'rule' OR cost_entry_id NOT IN (SELECT id FROM cost_entries)
  UNION ALL
  SELECT cost_entry_id, cohort_id, allocated_amount, 'rule' FROM best b
  WHERE NOT EXISTS (
    SELECT 1 FROM allocations a
    WHERE a.method IS DISTINCT FROM 'rule' AND a.cost_entry_id = b.cost_entry_id AND a.cohort_id = b.cohort_id
  )
), stacked AS (
  SELECT cost_entry_id, cohort_id, allocated_amount, method, 1 AS was, 0 AS is_now FROM allocations
  UNION ALL
  SELECT *, 0, 1 FROM after
), counted AS (
  SELECT cost_entry_id, cohort_id, allocated_amount, method, sum(was) AS was, sum(is_now) AS is_now FROM stacked GROUP BY ALL
)
SELECT cost_entry_id, cohort_id,
  CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(is_now) = 0 THEN 'removed' ELSE 'changed' END AS change,
  sum(greatest(was - is_now, 0))::BIGINT AS removed_rows,
  sum(greatest(is_now - was, 0))::BIGINT AS added_rows,
  sum(allocated_amount * was)::DECIMAL(22,2) AS amount_before,
  sum(allocated_amount * is_now)::DECIMAL(22,2) AS amount_after
FROM counted
GROUP BY cost_entry_id, cohort_id
HAVING sum(abs(was - is_now)) > 0
