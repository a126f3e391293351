WITH hosts AS (
    SELECT exec_host, count(*) AS tasks,
           count(*) FILTER (task_id IN (SELECT task_id FROM task_message WHERE message_lvl = 1))
               AS error_tasks
    FROM task_runs
    WHERE exec_host IS NOT NULL
    GROUP BY ALL
)
SELECT exec_host, tasks, error_tasks, error_tasks / tasks AS error_rate,
       (error_rate - usual) / nullif(sqrt(usual * (1 - usual) / tasks), 0) AS z_score
FROM (SELECT *, sum(error_tasks) OVER () / sum(tasks) OVER () AS usual FROM hosts)
