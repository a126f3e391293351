SELECT task_id, status, count(*) FILTER (message_lvl = 1) AS errors,
       count(*) FILTER (message_lvl = 2) AS warnings, count(*) FILTER (message_lvl = 3) AS notices,
       count(message_time) - errors - warnings - notices AS others,
       min(message_lvl) FILTER (message_lvl IN (1, 2, 3)) AS worst_lvl,
       min(message_time) AS first_time, max(message_time) AS last_time
FROM task_runs FULL JOIN task_message USING (task_id)
GROUP BY task_id, status
