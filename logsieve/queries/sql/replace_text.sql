SELECT log_id, chunk_seq, t.text AS text_before, c.text AS text_after
FROM trim_text t JOIN clean_chunks c USING (log_id, chunk_seq)
WHERE t.text <> c.text
