SELECT pfw_attempt_id, row_number() OVER timeline AS entry_no, message_time, log_id, head_line,
       task_id, message_lvl, message,
       epoch_us(message_time) - epoch_us(lag(message_time) OVER timeline) AS gap_us
FROM (SELECT * FROM extract_messages UNION ALL SELECT * FROM post_messages)
WHERE pfw_attempt_id IS NOT NULL
WINDOW timeline AS (
    PARTITION BY pfw_attempt_id
    ORDER BY message_time, log_id NULLS FIRST, head_line NULLS FIRST, task_id NULLS FIRST,
             message_lvl NULLS FIRST, message NULLS FIRST)
