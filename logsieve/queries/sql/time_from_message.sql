WITH stamped AS (
    SELECT m.log_id, head_line, ingest_time, coalesce(
        nullif(regexp_extract(message,
            '\d{4}-\d\d-\d\d[\t-\r\x1c-\x1f\x85\p{Z}]+\d\d:\d\d:\d\d(\.\d{1,6})?'), ''),
        regexp_extract(message,
            '\d{4}/\d\d/\d\d[\t-\r\x1c-\x1f\x85\p{Z}]+\d\d:\d\d:\d\d(\.\d{1,6})?')
    ).replace('/', '-').regexp_replace('[^0-9:.-]+', ' ') AS stamp
    FROM assemble_messages m JOIN numbered_lines z ON z.log_id = m.log_id
        AND z.line_no = m.last_line
), parsed AS (
    SELECT *, if(regexp_matches(stamp, '^0000| 24'), NULL, try_cast(stamp AS TIMESTAMP)) AS printed
    FROM stamped
)
SELECT e.* REPLACE (coalesce(printed, ingest_time) AS message_time),
       printed IS NOT NULL AS from_text
FROM extract_messages e JOIN parsed USING (log_id, head_line)
