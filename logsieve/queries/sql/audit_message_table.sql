WITH tested AS (
    SELECT task_id, t.task_id IS NULL AS unknown_task,
           t.pfw_attempt_id <> m.pfw_attempt_id AS wrong_attempt,
           ops_message_pattern_id NOT IN (0, 9999) AND id IS NULL AS unknown_rule,
           coalesce(message_lvl, 0) NOT IN (1, 2, 3) AS bad_level,
           log_id IS NOT NULL AND count(head_line) OVER (PARTITION BY log_id, head_line) > 1
               AS repeated_key
    FROM task_message m
    LEFT JOIN task_runs t USING (task_id)
    LEFT JOIN ops_message_pattern ON id = ops_message_pattern_id
)
SELECT task_id, problem, count(*) AS n_rows
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (task_id)) INTO NAME problem VALUE holds)
WHERE holds
GROUP BY ALL
