WITH warnings AS (
    SELECT DISTINCT ON (task_id, message_time) *
    FROM task_message
    WHERE message_lvl = 2
    ORDER BY ops_message_pattern_id DESC, message DESC NULLS LAST
)
SELECT e.task_id, e.message_time AS error_time, e.ops_message_pattern_id AS error_rule_id,
       e.message AS error_message, w.message_time AS warning_time,
       w.ops_message_pattern_id AS warning_rule_id, w.message AS warning_message,
       epoch_us(e.message_time) - epoch_us(w.message_time) AS lead_us
FROM (FROM task_message WHERE message_lvl = 1) e
ASOF LEFT JOIN warnings w ON e.task_id = w.task_id AND e.message_time > w.message_time
