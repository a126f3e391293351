SELECT * EXCLUDE (log_id, head_line, complete) FROM extract_messages WHERE complete
