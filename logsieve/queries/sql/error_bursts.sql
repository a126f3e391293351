WITH marked AS (
    SELECT *,
           message_time > lag(message_time) OVER (PARTITION BY pfw_attempt_id ORDER BY message_time)
                             + INTERVAL 5 MINUTE AS after_pause
    FROM task_message
    WHERE message_lvl = 1
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY pfw_attempt_id ORDER BY message_time)
               AS burst
    FROM marked
)
SELECT pfw_attempt_id, min(message_time) AS burst_start, max(message_time) AS burst_end,
       count(*) AS errors, count(DISTINCT task_id) AS tasks,
       count(DISTINCT ops_message_pattern_id) AS rules
FROM numbered
GROUP BY pfw_attempt_id, burst
