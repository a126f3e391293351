SELECT * FROM extract_messages WHERE task_id IS NOT NULL AND pfw_attempt_id IS NOT NULL
