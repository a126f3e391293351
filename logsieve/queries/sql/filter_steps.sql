-- Each chunk's text after trimming, and after each replacement in turn.
WITH RECURSIVE applying AS (
    SELECT *, row_number() OVER (PARTITION BY context ORDER BY source, seq) AS step
    FROM scopes JOIN filter_rules USING (rule_set, scope)
    WHERE replace_pattern <> ''
), walk AS (
    SELECT log_id, chunk_seq, to_json([rule_set, execname]) AS context, 0::BIGINT AS step,
           NULL::BIGINT AS seq, 0::BIGINT AS replacements,
           regexp_replace(coalesce(text, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+$', '') AS text
    FROM chunks
    UNION ALL
    SELECT log_id, chunk_seq, f.context, f.step, f.seq,
           len(string_split(text, replace_pattern)) - 1,
           replace(text, replace_pattern, coalesce(with_pattern, ''))
    FROM walk w JOIN applying f ON f.context = w.context AND f.step = w.step + 1
)
SELECT * FROM walk
