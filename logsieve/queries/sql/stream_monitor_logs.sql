-- chunks: monitored_chunks
WITH written AS (
    SELECT log_id, 'line' AS kind, line AS text FROM numbered_lines WHERE writable AND archived
    UNION ALL BY NAME
    SELECT log_id, if(task_id IS NULL OR pfw_attempt_id IS NULL, 'reject', 'message') AS kind,
           message AS text, message_lvl, head_line
    FROM stream_extract SEMI JOIN (FROM chunks WHERE writable AND usedb) USING (log_id)
)
SELECT log_id,
       CASE WHEN NOT writable THEN 'refused' WHEN usedb THEN 'scanned' ELSE 'not_scanned' END
           AS outcome,
       count(*) FILTER (kind = 'line') AS archived_lines,
       sum(if(kind = 'line', length(text), 0))::BIGINT AS archived_chars,
       count(*) FILTER (kind = 'message') AS stored_messages,
       count(*) FILTER (kind = 'message' AND message_lvl = 1) AS stored_errors,
       sum(if(kind = 'message', length(text), 0))::BIGINT AS stored_chars,
       count(*) FILTER (kind = 'reject') AS rejected_messages,
       max(head_line) FILTER (kind = 'message') AS last_head_line
FROM (SELECT DISTINCT log_id, writable, usedb FROM chunks) LEFT JOIN written USING (log_id)
GROUP BY ALL
