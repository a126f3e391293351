SELECT signature, count(*) AS messages, count(DISTINCT log_id) AS logs,
       min(message_lvl) AS worst_lvl,
       min(message_time) AS first_seen, min(log_id) AS example_log_id,
       first(head_line ORDER BY log_id, head_line) AS example_head_line
FROM scanned_signatures ANTI JOIN stored_signatures USING (signature)
WHERE message_lvl IN (1, 2)
GROUP BY ALL
