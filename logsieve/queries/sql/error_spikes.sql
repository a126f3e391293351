WITH hourly AS (
    SELECT ops_message_pattern_id AS rule_id, date_trunc('hour', message_time) AS hour_start,
           count(*) AS errors, count(DISTINCT task_id) AS tasks
    FROM task_message
    WHERE message_lvl = 1
    GROUP BY ALL
)
SELECT *, (sum(errors) OVER (PARTITION BY rule_id ORDER BY hour_start
                             RANGE INTERVAL 24 HOUR PRECEDING)
           - errors)::BIGINT AS previous_errors
FROM hourly
QUALIFY errors >= 3 AND 6 * errors > previous_errors
