-- DuckDB's digit class is ASCII only, so it is widened to match the rules' meaning.
SELECT pattern, replace(pattern, '\d', '\p{Nd}') AS regex
FROM (
    SELECT pattern FROM ops_message_pattern
    UNION SELECT pattern FROM ops_message_ignore
    UNION SELECT unnest(patterns).pattern FROM inline_configs
    UNION SELECT unnest(excludes).pattern FROM inline_configs
)
WHERE pattern <> '' AND try(regexp_matches('', pattern)) IS NOT NULL
