SELECT * FROM stream_post_messages WHERE reject_reason IS NOT NULL
UNION ALL
SELECT *, if(task_id IS NULL, 'null_task_id', 'null_attempt_id')
FROM extract_messages
WHERE task_id IS NULL OR pfw_attempt_id IS NULL
