SELECT log_id, head_line, log_file FROM extract_messages
