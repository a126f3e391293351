WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY execname, regexp_replace(line, '[0-9]+', '#', 'g'))
              / count(*) OVER (PARTITION BY execname) AS share
    FROM numbered_lines
)
SELECT log_id, count(*) AS lines, avg(-ln(share)) AS score,
       first(line_no ORDER BY share, line_no) AS rarest_line_no,
       first(line ORDER BY share, line_no) AS rarest_line
FROM rated
GROUP BY ALL
