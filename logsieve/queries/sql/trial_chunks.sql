-- Every log twice: as it is scanned now, and as it would be with all match rules enabled.
SELECT DISTINCT * REPLACE (side || log_id AS log_id), false AS after_silence
FROM log_chunks, (VALUES ('old', 'catalog'), ('new', 'all enabled')) sides(side, rule_set)
