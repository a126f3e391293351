WITH RECURSIVE lineages AS (
    SELECT task_id, [task_id] AS lineage
    FROM task_runs t ANTI JOIN task_runs p ON t.parent_task_id = p.task_id
    UNION ALL
    SELECT t.task_id, list_append(lineage, t.task_id)
    FROM lineages l JOIN task_runs t ON t.parent_task_id = l.task_id
), subtrees AS (
    SELECT ancestor AS task_id, count(DISTINCT d.task_id) AS subtree_tasks,
           count(*) FILTER (message_lvl = 1) AS subtree_errors,
           count(*) FILTER (message_lvl = 2) AS subtree_warnings
    FROM (SELECT task_id, unnest(lineage) AS ancestor FROM lineages) d LEFT JOIN task_message
        USING (task_id)
    GROUP BY ancestor
)
SELECT task_id, lineage[1] AS root_task_id, (len(lineage) - 1)::INTEGER AS depth, subtree_tasks,
       subtree_errors, subtree_warnings
FROM lineages JOIN subtrees USING (task_id)
