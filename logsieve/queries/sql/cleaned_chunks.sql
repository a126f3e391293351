SELECT c.* EXCLUDE (text), context, f.text
FROM chunks c
JOIN (SELECT log_id, chunk_seq, context, arg_max(text, step) AS text
    FROM filter_steps GROUP BY ALL) f
    USING (log_id, chunk_seq)
