WITH due AS (
    SELECT log_id, line_no AS last_line,
           (max(ingest_time) OVER (PARTITION BY log_id ORDER BY line_no))::DATE AS run_day
    FROM numbered_lines
)
SELECT e.*, run_day
FROM extract_messages e
JOIN assemble_messages USING (log_id, head_line)
JOIN due USING (log_id, last_line)
WHERE e.complete
