WITH retries AS (
    SELECT log_id, lag(log_id) OVER (PARTITION BY log_file ORDER BY opened_at, log_id)
           AS previous_log_id
    FROM log_manifest SEMI JOIN log_chunks USING (log_id)
    WHERE log_file IS NOT NULL
    QUALIFY previous_log_id IS NOT NULL
)
SELECT r.log_id, signature, previous_log_id, count(*) FILTER (m.log_id <> r.log_id) AS n_before,
       count(*) FILTER (m.log_id = r.log_id) AS n_after,
       CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'gone' ELSE 'kept' END AS difference
FROM retries r JOIN scanned_signatures m ON m.log_id IN (r.log_id, previous_log_id)
GROUP BY r.log_id, signature, previous_log_id
