SELECT *, CASE WHEN task_id IS NULL THEN 'null_task_id'
               WHEN pfw_attempt_id IS NULL THEN 'null_attempt_id'
               WHEN length(message) > 4000 THEN 'too_long' END AS reject_reason
FROM shaped_posts
