WITH counted AS (
    SELECT executable, signature, count(DISTINCT task_id) AS tasks, count(*) AS messages
    FROM stored_signatures
    JOIN (SELECT DISTINCT task_id, unnest(string_split(execname, ',')) AS executable FROM task_runs)
        USING (task_id)
    WHERE message_lvl = 1 AND executable <> ''
    GROUP BY ALL
)
SELECT executable,
       row_number() OVER (PARTITION BY executable ORDER BY tasks DESC, messages DESC,
       signature)::INTEGER
           AS place,
       signature, tasks, messages
FROM counted
QUALIFY place <= 5
