WITH outcomes AS (
    SELECT log_id, status <> 0 AS failed, count(*) FILTER (failed) OVER () AS all_failed,
           count(*) FILTER (NOT failed) OVER () AS all_good
    FROM log_manifest SEMI JOIN log_chunks USING (log_id) JOIN task_runs USING (task_id)
    WHERE status IS NOT NULL
), counted AS (
    SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS signature, all_failed, all_good,
           count(DISTINCT log_id) FILTER (failed) AS failed_logs,
           count(DISTINCT log_id) FILTER (NOT failed) AS good_logs
    FROM numbered_lines
    ANTI JOIN line_ignores USING (log_id, line_no)
    ANTI JOIN message_lines USING (log_id, line_no)
    JOIN outcomes USING (log_id)
    GROUP BY ALL
)
SELECT signature, failed_logs, good_logs,
       ((failed_logs + 1) / (all_failed + 2)) / ((good_logs + 1) / (all_good + 2)) AS ratio
FROM counted
WHERE failed_logs >= 2
    AND (failed_logs + 1) * (all_good + 2) >= 2 * (good_logs + 1) * (all_failed + 2)
