WITH readings AS (
    SELECT log_id, head_line, task_id, message_time, rule_id,
           try_cast(regexp_extract(a.message, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS DOUBLE)
               AS reading
    FROM assemble_messages a JOIN extract_messages USING (log_id, head_line)
    WHERE isfinite(reading) AND rule_id IN (
        SELECT rule_id FROM match_rules
        WHERE rule_set = 'catalog' AND only_matched AND number_of_lines > 0)
), centred AS (
    SELECT *, quantile_disc(reading, 0.5) OVER (PARTITION BY rule_id) AS rule_median FROM readings
), spread AS (
    SELECT *, quantile_disc(abs(reading - rule_median), 0.5) OVER (PARTITION BY rule_id)
                  AS rule_spread
    FROM centred
)
SELECT *, (reading - rule_median) / nullif(rule_spread, 0) AS score FROM spread
