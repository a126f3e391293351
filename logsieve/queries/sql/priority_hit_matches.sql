SELECT * REPLACE (ordinal = min(ordinal) OVER (PARTITION BY log_id, line_no) AS wins)
FROM line_matches ANTI JOIN line_ignores USING (log_id, line_no)
