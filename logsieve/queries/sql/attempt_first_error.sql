SELECT pfw_attempt_id, message_time, task_id, log_id, head_line, message,
       count(*) OVER attempt AS errors, count(DISTINCT task_id) OVER attempt AS error_tasks
FROM task_message
WHERE message_lvl = 1
WINDOW attempt AS (PARTITION BY pfw_attempt_id)
QUALIFY row_number() OVER (
    attempt ORDER BY message_time, task_id, log_id NULLS FIRST, head_line NULLS FIRST,
                     message NULLS FIRST) = 1
