SELECT s.log_file,
       row_number() OVER (PARTITION BY s.log_file ORDER BY opened_at, log_id, line_no) AS file_line,
       line
FROM surviving_logs s JOIN numbered_lines USING (log_id)
