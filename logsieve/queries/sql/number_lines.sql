SELECT log_id, line_no, chunk_seq, line,
       if(contains(log_file, 'runjob.out'), 0, line_no) AS log_line
FROM numbered_lines
