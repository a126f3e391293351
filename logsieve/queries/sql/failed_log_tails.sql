SELECT log_id, line_no,
       row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC)::INTEGER AS from_end,
       line, t.task_id, status
FROM numbered_lines JOIN log_manifest m USING (log_id) JOIN task_runs t ON t.task_id = m.task_id
WHERE status <> 0
QUALIFY from_end <= 10
