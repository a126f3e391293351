WITH stamped AS (
    SELECT *, coalesce(
        nullif(regexp_extract(text,
            '\d{4}-\d\d-\d\d[\t-\r\x1c-\x1f\x85\p{Z}]+\d\d:\d\d:\d\d(\.\d{1,6})?'), ''),
        regexp_extract(text,
            '\d{4}/\d\d/\d\d[\t-\r\x1c-\x1f\x85\p{Z}]+\d\d:\d\d:\d\d(\.\d{1,6})?')
    ).replace('/', '-').regexp_replace('[^0-9:.-]+', ' ') AS stamp
    FROM cleaned_chunks
), parsed AS (
    SELECT *, if(regexp_matches(stamp, '^0000| 24'), NULL, try_cast(stamp AS TIMESTAMP)) AS printed
    FROM stamped
)
SELECT log_id, chunk_seq, coalesce(printed, ingest_time) AS chunk_time,
       printed IS NOT NULL AS from_text
FROM parsed
