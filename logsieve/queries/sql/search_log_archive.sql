WITH archived AS (
    SELECT s.log_file, line, log_id, line_no, s.task_id,
           row_number() OVER (PARTITION BY s.log_file ORDER BY opened_at, log_id, line_no) AS file_line
    FROM surviving_logs s JOIN numbered_lines USING (log_id)
)
SELECT pattern, log_file, file_line, line, regexp_extract(line, '(?is)' || pattern) AS matched,
       log_id, line_no, task_id
FROM archived
JOIN (VALUES ('swap use|nearly full'), ('volume (amber|birch)'), ('TEMPÉRATURE [0-9]+'))
    searches(pattern) ON regexp_matches(line, '(?is)' || pattern)
