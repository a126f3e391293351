-- The named logs that were opened for writing, and that no later one has overwritten.
SELECT *
FROM log_manifest
WHERE log_file IS NOT NULL AND coalesce(open_mode, 'w') IN ('w', 'a')
QUALIFY count(*) FILTER (coalesce(open_mode, 'w') = 'w') OVER (
    PARTITION BY log_file ORDER BY opened_at, log_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
