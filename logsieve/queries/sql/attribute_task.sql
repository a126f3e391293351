SELECT log_id, head_line, task_id, pfw_attempt_id FROM extract_messages
