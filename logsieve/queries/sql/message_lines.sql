-- Steps through each log one line at a time, keeping track of the lines still owed.
WITH RECURSIVE marked AS MATERIALIZED (
    SELECT log_id, line_no, after_silence, contains(l.line, 'File') AS is_frame, h.rule_id,
           h.is_traceback,
           if(only_matched AND number_of_lines > 0, 0,
              greatest(0, number_of_lines - 1 + ends_with(l.line, ':')::INTEGER)) AS debt,
           l.line, if(only_matched AND number_of_lines > 0, matched, l.line) AS opening
    FROM numbered_lines l LEFT JOIN (FROM hit_matches WHERE wins) h USING (log_id, line_no)
), walk AS (
    SELECT DISTINCT log_id, 0::BIGINT AS line_no, false AS continues, NULL::BIGINT AS head_line,
           0 AS owed, false AS in_traceback
    FROM marked
    UNION ALL
    SELECT m.log_id, m.line_no, w.owed > 0 AND NOT after_silence AS goes_on,
           CASE WHEN goes_on THEN w.head_line WHEN rule_id IS NOT NULL THEN m.line_no END,
           if(goes_on, w.owed + if(w.in_traceback AND is_frame, 1, -1), debt),
           if(goes_on, w.in_traceback, is_traceback)
    FROM walk w JOIN marked m ON m.log_id = w.log_id AND m.line_no = w.line_no + 1
)
SELECT walk.*, rule_id, if(continues, line, opening) AS piece
FROM walk JOIN marked USING (log_id, line_no)
WHERE head_line IS NOT NULL
