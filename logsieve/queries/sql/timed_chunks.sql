SELECT *, 'catalog' AS rule_set,
       coalesce(ingest_time > max(ingest_time) OVER earlier + INTERVAL 10 MINUTE, false)
           AS after_silence
FROM (SELECT DISTINCT * FROM log_chunks)
WINDOW earlier AS (
    PARTITION BY log_id ORDER BY chunk_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
