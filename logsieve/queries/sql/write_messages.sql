SELECT * FROM task_message UNION ALL SELECT * FROM accepted_messages
