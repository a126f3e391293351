SELECT log_id, chunk_seq, ingest_time, text,
       max(chunk_seq) OVER (PARTITION BY log_id ORDER BY ingest_time
                            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS passed_seq
FROM chunks
QUALIFY passed_seq > chunk_seq
