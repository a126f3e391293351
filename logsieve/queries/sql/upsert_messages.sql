SELECT n.*, if(s.log_id IS NULL, 'inserted', 'updated') AS origin
FROM accepted_messages n
LEFT JOIN (SELECT DISTINCT log_id, head_line FROM task_message) s USING (log_id, head_line)
UNION ALL
SELECT *, 'kept' FROM task_message ANTI JOIN accepted_messages USING (log_id, head_line)
