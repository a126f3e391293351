WITH judged AS (
    SELECT q.*, coalesce(q.pfw_attempt_id, t.pfw_attempt_id) AS attempt,
           q.task_id IS NOT NULL AND attempt IS NOT NULL AS moves
    FROM quarantine_messages q LEFT JOIN task_runs t USING (task_id)
)
SELECT * FROM stream_post_messages WHERE reject_reason IS NULL
UNION ALL
SELECT *, NULL FROM accepted_messages
UNION ALL
SELECT * EXCLUDE (attempt, moves) FROM judged WHERE NOT moves
UNION ALL
SELECT * EXCLUDE (attempt, moves) REPLACE (
    attempt AS pfw_attempt_id, NULL AS reject_reason,
    if(length(message) > 4000, message[:3998] || '?', message) AS message)
FROM judged WHERE moves
