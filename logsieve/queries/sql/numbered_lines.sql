SELECT * EXCLUDE (place) REPLACE (after_silence AND place = 1 AS after_silence),
       row_number() OVER (PARTITION BY log_id ORDER BY chunk_seq, place) AS line_no
FROM (
    SELECT * EXCLUDE (text), unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM cleaned_chunks
)
