WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY head_line)
              - row_number() OVER (
                  PARTITION BY log_id, ops_message_pattern_id, signature ORDER BY head_line) AS run
    FROM scanned_signatures
)
SELECT log_id, min(head_line) AS head_line, max(head_line) AS last_head_line,
       ops_message_pattern_id AS rule_id, count(*) AS repeats,
       arg_min(message, head_line) AS message
FROM runs
GROUP BY log_id, ops_message_pattern_id, signature, run
