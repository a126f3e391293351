WITH RECURSIVE failures AS (SELECT * FROM task_runs WHERE status <> 0), spread AS (
    SELECT task_id, task_id AS top_task_id, 0 AS hops
    FROM failures t ANTI JOIN failures p ON t.parent_task_id = p.task_id
    UNION ALL
    SELECT t.task_id, top_task_id, hops + 1 FROM spread s JOIN failures t
           ON t.parent_task_id = s.task_id
)
SELECT s.*, last_error
FROM spread s
ANTI JOIN failures child ON child.parent_task_id = s.task_id
LEFT JOIN stream_task_status USING (task_id)
