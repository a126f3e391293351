SELECT task_id, t.pfw_attempt_id, execname, status, count(message_time) AS other_messages,
       count(*) FILTER (message_lvl = 2) AS warnings
FROM task_runs t
LEFT JOIN (FROM task_message UNION ALL FROM extract_messages UNION ALL FROM post_messages)
    USING (task_id)
WHERE status <> 0
GROUP BY ALL
HAVING count(*) FILTER (message_lvl = 1) = 0
