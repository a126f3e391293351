SELECT log_id, ingest_time AS silent_from,
       lead(ingest_time) OVER (PARTITION BY log_id ORDER BY ingest_time, chunk_seq) AS silent_until,
       chunk_seq AS last_chunk_seq, text AS last_text
FROM chunks
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
