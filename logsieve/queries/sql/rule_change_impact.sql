-- chunks: trial_chunks
WITH scanned AS (SELECT * REPLACE (log_id[4:] AS log_id), m.log_id[:3] AS side
    FROM assemble_messages m)
SELECT log_id, head_line,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       o.rule_id AS old_rule_id, n.rule_id AS new_rule_id, o.message AS old_message,
       n.message AS new_message
FROM (FROM scanned WHERE side = 'old') o
FULL JOIN (FROM scanned WHERE side = 'new') n USING (log_id, head_line)
WHERE (o.rule_id, o.message, o.complete) IS DISTINCT FROM (n.rule_id, n.message, n.complete)
