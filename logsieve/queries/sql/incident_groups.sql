WITH RECURSIVE errors AS (
    SELECT task_id, message_time, t.pfw_attempt_id, exec_host
    FROM task_message JOIN task_runs t USING (task_id)
    WHERE message_lvl = 1
), links AS MATERIALIZED (
    SELECT DISTINCT a.task_id, b.task_id AS other
    FROM errors a JOIN errors b
        ON b.message_time BETWEEN a.message_time - INTERVAL 10 MINUTE
            AND a.message_time + INTERVAL 10 MINUTE
    WHERE a.pfw_attempt_id = b.pfw_attempt_id OR a.exec_host = b.exec_host
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.task_id, l.other FROM reached r JOIN links l ON l.task_id = r.other
)
SELECT r.task_id, min(other) AS incident_id, count(DISTINCT other) AS incident_tasks,
       min(message_time) AS incident_start
FROM reached r JOIN errors e ON e.task_id = r.other
GROUP BY ALL
