WITH fired AS (
    SELECT task_id, ops_message_pattern_id AS rule_id, count(*) OVER (PARTITION BY rule_id) AS tasks
    FROM task_message
    GROUP BY task_id, rule_id
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS both_tasks, a.tasks AS tasks_a,
       b.tasks AS tasks_b,
       count(*) * (SELECT count(DISTINCT task_id) FROM task_message) / (a.tasks * b.tasks) AS lift
FROM fired a JOIN fired b ON a.task_id = b.task_id AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.tasks, b.tasks
HAVING count(*) >= 2
