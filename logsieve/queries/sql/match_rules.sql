WITH entries AS (
    SELECT config_id, generate_subscripts(patterns, 1) AS place, unnest(patterns, recursive := true)
    FROM inline_configs
), surviving AS (
    SELECT *, coalesce(try_cast(priority AS INTEGER), place) AS rank
    FROM entries
    WHERE pattern IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY config_id, rank)
), listed AS (
    SELECT rule_set, 1 AS source, rank, 9999 AS rule_id, pattern, try_cast(lvl AS INTEGER) AS lvl,
           try_cast(number_of_lines AS INTEGER) AS number_of_lines, only_matched,
           coalesce(execname, 'global') AS scope
    FROM surviving JOIN rule_sets USING (config_id)
    UNION ALL
    SELECT rule_set, 2, priority, id, pattern, lvl, number_of_lines, only_matched, execname
    FROM ops_message_pattern
    JOIN rule_sets ON catalog_patterns AND (used = 'y' OR rule_set = 'all enabled')
)
SELECT rule_set, scope, rule_id, pattern, regex, coalesce(lvl, 1) AS lvl,
       coalesce(number_of_lines, 1) AS number_of_lines,
       coalesce(only_matched NOT IN ('N', 'n'), false) AS only_matched,
       row_number() OVER (PARTITION BY rule_set ORDER BY source, rank NULLS LAST, rule_id) AS place
FROM listed JOIN usable_patterns USING (pattern)
