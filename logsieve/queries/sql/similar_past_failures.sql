WITH profiles AS (
    SELECT is_past, task_id, status, list(DISTINCT signature) AS kinds
    FROM (SELECT false AS is_past, task_id, message_lvl, signature FROM scanned_signatures
          UNION ALL SELECT true, task_id, message_lvl, signature FROM stored_signatures)
    JOIN task_runs USING (task_id)
    WHERE message_lvl IN (1, 2) AND status <> 0
    GROUP BY ALL
), pairs AS (
    SELECT c.task_id, p.task_id AS past_task_id, p.status AS past_status,
           len(list_intersect(c.kinds, p.kinds)) AS shared,
           shared / (len(c.kinds) + len(p.kinds) - shared) AS similarity
    FROM profiles c JOIN profiles p ON p.is_past AND NOT c.is_past AND p.task_id <> c.task_id
)
SELECT task_id,
       (row_number() OVER (PARTITION BY task_id ORDER BY similarity DESC, past_task_id DESC))::INT
           AS match_rank,
       past_task_id, past_status, shared, similarity
FROM pairs
WHERE similarity >= 0.25
QUALIFY match_rank <= 3
