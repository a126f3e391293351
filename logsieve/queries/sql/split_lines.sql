SELECT log_id, chunk_seq,
       (line_no - min(line_no) OVER (PARTITION BY log_id, chunk_seq))::INTEGER AS position, line
FROM numbered_lines
