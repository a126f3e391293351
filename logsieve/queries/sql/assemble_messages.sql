SELECT log_id, head_line, max(line_no) AS last_line, first(rule_id ORDER BY line_no) AS rule_id,
       string_agg(piece, chr(10) ORDER BY line_no) AS message,
       arg_max(owed, line_no) = 0 AS complete
FROM message_lines
GROUP BY ALL
