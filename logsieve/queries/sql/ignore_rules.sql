SELECT *
FROM (
    SELECT rule_set, pattern, coalesce(execname, 'global') AS scope
    FROM (SELECT config_id, unnest(excludes, recursive := true) FROM inline_configs)
    JOIN rule_sets USING (config_id)
    UNION
    SELECT rule_set, pattern, execname
    FROM ops_message_ignore JOIN rule_sets ON catalog_patterns AND used = 'y'
) JOIN usable_patterns USING (pattern)
