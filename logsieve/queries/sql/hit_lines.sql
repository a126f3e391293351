SELECT l.*, lvl FROM numbered_lines l JOIN hit_matches USING (log_id, line_no) WHERE wins
