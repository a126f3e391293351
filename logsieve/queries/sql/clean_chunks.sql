SELECT log_id, chunk_seq, text FROM cleaned_chunks
