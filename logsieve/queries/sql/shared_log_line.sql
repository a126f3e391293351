SELECT log_id, head_line, log_line FROM extract_messages
