SELECT task_id, count(*) AS messages, count(*) FILTER (message_lvl = 1) AS errors,
       max(message_time) AS last_seen,
       max(message_time) FILTER (message_lvl = 1) AS last_error_time,
       last(message ORDER BY message_time, message NULLS FIRST) FILTER (message_lvl = 1)
           AS last_error
FROM task_message
GROUP BY ALL
