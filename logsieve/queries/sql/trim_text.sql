SELECT log_id, chunk_seq, text FROM filter_steps WHERE step = 0
