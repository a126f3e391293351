SELECT s.log_file,
       bool_and(coalesce(status = 0 AND end_time < TIMESTAMP '2025-03-26', false)) AS expired,
       count(*) AS lines_before, if(expired, 0, count(*)) AS lines_after,
       if(expired, 0, sum(length(line)))::BIGINT AS chars_after
FROM surviving_logs s JOIN numbered_lines USING (log_id)
LEFT JOIN task_runs t ON t.task_id = s.task_id
GROUP BY s.log_file
