WITH listed AS (
    SELECT 'match' AS kind, id AS rule_id, pattern, execname, used FROM ops_message_pattern
    UNION ALL SELECT 'ignore', NULL, pattern, execname, used FROM ops_message_ignore
    UNION ALL SELECT 'filter', seq, replace_pattern, execname, used FROM ops_message_filter
)
SELECT * EXCLUDE (used)
FROM (
    SELECT *, 'no_pattern' AS problem FROM listed WHERE coalesce(pattern, '') = ''
    UNION ALL
    SELECT *, 'malformed' FROM listed ANTI JOIN usable_patterns USING (pattern)
    WHERE kind <> 'filter' AND pattern <> ''
    UNION ALL
    SELECT *, 'bad_flag' FROM listed WHERE coalesce(used, '') NOT IN ('y', 'n')
    UNION ALL
    SELECT *, 'unknown_scope' FROM listed ANTI JOIN scopes ON scope = execname
    WHERE execname IS DISTINCT FROM 'global'
)
