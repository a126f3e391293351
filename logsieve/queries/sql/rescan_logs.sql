WITH updated AS (
    SELECT * FROM task_message ANTI JOIN log_chunks USING (log_id)
    UNION ALL
    SELECT * FROM accepted_messages
), dropped AS (
    SELECT log_id, head_line FROM task_message WHERE head_line IS NOT NULL
    EXCEPT
    SELECT log_id, head_line FROM updated
)
SELECT log_id, log_id IN (SELECT log_id FROM log_chunks) AS rescanned,
       (SELECT count(*) FROM task_message t WHERE t.log_id = l.log_id) AS rows_before,
       (SELECT count(*) FROM updated u WHERE u.log_id = l.log_id) AS rows_after,
       (SELECT count(*) FROM updated u WHERE u.log_id = l.log_id AND message_lvl = 1)
           AS errors_after,
       (SELECT count(*) FROM dropped d WHERE d.log_id = l.log_id) AS heads_dropped
FROM (SELECT log_id FROM log_chunks UNION SELECT log_id FROM task_message) l
WHERE log_id IS NOT NULL
