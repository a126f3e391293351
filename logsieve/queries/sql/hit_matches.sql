SELECT * FROM line_matches ANTI JOIN line_ignores USING (log_id, line_no)
