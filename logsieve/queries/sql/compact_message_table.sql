WITH kept AS (
    SELECT *, message_time::DATE AS message_day
    FROM task_message
    WHERE message_lvl IS DISTINCT FROM 3 OR message_time >= TIMESTAMP '2025-03-08'
)
SELECT DISTINCT * FROM kept WHERE log_id IS NOT NULL
UNION ALL
SELECT * FROM kept WHERE log_id IS NULL
