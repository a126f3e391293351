SELECT signature, count(*) AS messages, count(DISTINCT task_id) AS tasks,
       count(DISTINCT pfw_attempt_id) AS attempts, min(message_time) AS first_seen,
       max(message_time) AS last_seen, min(message) AS example
FROM stored_signatures
GROUP BY ALL
