SELECT * FROM task_message SEMI JOIN task_ids USING (task_id)
