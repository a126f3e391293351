SELECT log_id, line_no, l.line, h.wins IS NOT NULL AS hides_match,
       head_line IS NOT NULL AS in_message
FROM numbered_lines l
SEMI JOIN line_ignores USING (log_id, line_no)
LEFT JOIN (FROM line_matches WHERE wins) h USING (log_id, line_no)
LEFT JOIN message_lines USING (log_id, line_no)
