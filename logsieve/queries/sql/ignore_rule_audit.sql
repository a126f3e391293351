WITH suppressed AS (
    SELECT i.pattern, i.scope AS execname, line_no, lvl,
           count(*) OVER (PARTITION BY log_id, line_no) = 1 AS alone
    FROM line_ignores i LEFT JOIN (FROM line_matches WHERE wins) USING (log_id, line_no)
)
SELECT pattern, execname, count(line_no) AS matched_lines, count(lvl) AS hidden_hits,
       count(*) FILTER (lvl = 1) AS hidden_errors, count(lvl) FILTER (alone) AS hidden_alone
FROM (SELECT DISTINCT * FROM ops_message_ignore) LEFT JOIN suppressed USING (pattern, execname)
WHERE used = 'y' AND pattern IS NOT NULL AND execname IS NOT NULL
GROUP BY ALL
