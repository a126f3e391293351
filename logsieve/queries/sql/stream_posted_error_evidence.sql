SELECT p.task_id, p.ingest_time AS posted_at, log_id, chunk_seq, h.ingest_time AS printed_at,
       arg_min(line, h.line_no) AS error_line
FROM posted_messages p JOIN hit_lines h ON p.task_id = coalesce(h.tid, h.task_id)
WHERE level = 1 AND lvl = 1 AND h.ingest_time BETWEEN p.ingest_time - INTERVAL 5 MINUTE
    AND p.ingest_time
GROUP BY ALL
