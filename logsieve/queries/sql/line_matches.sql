-- Every applying match rule that matches a line, whether or not the line is ignored.
WITH found AS (
    SELECT log_id, line_no, line, r.*,
           regexp_extract(line, '(?is)^(.*?)(' || regex || ')', 1).length() AS start,
           regexp_extract(line, '(?is)' || regex) AS matched
    FROM numbered_lines
    JOIN regex_hits USING (context, line)
    JOIN applying_rules r USING (context, regex)
)
SELECT *, row_number() OVER (PARTITION BY log_id, line_no ORDER BY start, ordinal DESC) = 1 AS wins
FROM found
