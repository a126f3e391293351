-- chunks: monitored_chunks
WITH logs AS (
    SELECT log_id, writable, usedb, count(*) FILTER (writable AND archived) AS archived_lines
    FROM numbered_lines
    GROUP BY ALL
), found AS (
    SELECT *, task_id IS NOT NULL AND pfw_attempt_id IS NOT NULL AS stored FROM extract_messages
)
SELECT l.log_id,
       CASE WHEN NOT writable THEN 'refused' WHEN usedb THEN 'scanned' ELSE 'not_scanned' END
           AS outcome,
       archived_lines, count(*) FILTER (stored) AS stored_messages,
       count(*) FILTER (stored AND message_lvl = 1) AS stored_errors,
       count(*) FILTER (NOT stored) AS rejected_messages
FROM logs l LEFT JOIN found f ON f.log_id = l.log_id AND writable AND usedb
GROUP BY ALL
