SELECT coalesce(z.tid, z.task_id) AS task_id, z.pfw_attempt_id, t.chunk_time AS message_time,
       a.lvl AS message_lvl, m.rule_id AS ops_message_pattern_id,
       if(length(message) > 4000, message[:3998] || '?', message) AS message,
       coalesce(z.log_file, '') AS log_file,
       if(contains(a.log_file, 'runjob.out'), 0, head_line) AS log_line,
       m.log_id, head_line, complete
FROM assemble_messages m
JOIN hit_lines a ON a.log_id = m.log_id AND a.line_no = m.head_line
JOIN numbered_lines z ON z.log_id = m.log_id AND z.line_no = m.last_line
JOIN find_time t ON t.log_id = z.log_id AND t.chunk_seq = z.chunk_seq
