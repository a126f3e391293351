SELECT (3 - grouping(message_day) - grouping(execname) - grouping(message_lvl))::INTEGER AS grain,
       message_day, execname, message_lvl, count(*) AS messages,
       count(*) FILTER (NOT complete) AS incomplete, count(DISTINCT task_id) AS tasks
FROM (SELECT *, message_time::DATE AS message_day FROM task_message) LEFT JOIN task_runs
    USING (task_id)
GROUP BY ROLLUP (message_day, execname, message_lvl)
HAVING messages > 0
