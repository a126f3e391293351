SELECT log_id, line_no, coalesce(tid, l.task_id) AS task_id,
       row_number() OVER (PARTITION BY log_id, coalesce(tid, l.task_id) ORDER BY line_no)
           AS task_line,
       line
FROM numbered_lines l
WHERE contains(log_file, 'runjob.out')
