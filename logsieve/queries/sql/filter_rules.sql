SELECT rule_set, 1 AS source, seq, replace_pattern, with_pattern,
       coalesce(execname, 'global') AS scope
FROM (
    SELECT config_id, generate_subscripts(filters, 1) AS seq, unnest(filters, recursive := true)
    FROM inline_configs
) JOIN rule_sets USING (config_id)
UNION ALL
SELECT rule_set, 2, seq, replace_pattern, with_pattern, execname
FROM ops_message_filter JOIN rule_sets ON catalog_filters AND used = 'y'
