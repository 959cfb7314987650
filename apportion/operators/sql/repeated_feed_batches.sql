-- Batches where some line number occurs more than once.
WITH per_line AS (SELECT batch_id, line_no, count(*) AS n FROM entry_feed GROUP BY 1, 2)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, CAST(max(n) AS BIGINT) AS deliveries
FROM per_line GROUP BY batch_id HAVING sum(n) > count(*)
