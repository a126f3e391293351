SELECT exec_host, count(*) AS stamped_chunks,
       list_sort(list(epoch_us(chunk_time) - epoch_us(ingest_time)))[(stamped_chunks + 1) // 2]
           AS median_offset_us,
       abs(median_offset_us) > 60000000 AS skewed
FROM chunks JOIN find_time USING (log_id, chunk_seq) JOIN task_runs USING (task_id)
WHERE from_text AND exec_host IS NOT NULL
GROUP BY exec_host
