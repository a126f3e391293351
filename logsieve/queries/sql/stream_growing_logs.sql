-- chunks: file_chunks
-- A line is scanned with the first quarter of its file that holds its line feed, or else at the end.
WITH line_ends AS (
    SELECT log_id, chunk_seq, strlen(file_text) AS size,
           sum(strlen(text) + 1) OVER (PARTITION BY log_id ORDER BY chunk_seq) AS feed
    FROM read_logs JOIN log_files USING (log_id)
)
SELECT m.*, if(m.complete AND feed <= size, (4 * feed + size - 1) // size, 5)::INT AS stored_round
FROM accepted_messages m
JOIN assemble_messages a USING (log_id, head_line)
JOIN numbered_lines z ON z.log_id = m.log_id AND z.line_no = a.last_line
JOIN line_ends e ON e.log_id = z.log_id AND e.chunk_seq = z.chunk_seq
