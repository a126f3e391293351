SELECT m.log_id, m.head_line, line_no, distance, line
FROM assemble_messages m
JOIN extract_messages e USING (log_id, head_line)
JOIN (VALUES (-3), (-2), (-1), (1), (2), (3)) distances(distance) ON e.message_lvl = 1
JOIN numbered_lines l
    ON l.log_id = m.log_id AND l.line_no = if(distance < 0, m.head_line, m.last_line) + distance
