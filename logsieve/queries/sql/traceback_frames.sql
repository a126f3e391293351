WITH parts AS (
    SELECT log_id, head_line, generate_subscripts(string_split(message, chr(10)), 1) AS place,
           regexp_extract(unnest(string_split(message, chr(10))),
                          '^ *File "([^"]*)", line (\d{1,9}), in (.+)$', ['path', 'number', 'name'])
                              AS frame
    FROM assemble_messages
    WHERE contains(split_part(message, chr(10), 1), 'Traceback')
)
SELECT log_id, head_line, (row_number() OVER stack)::INTEGER AS depth, frame.path AS source_file,
       frame.number::INTEGER AS source_line, frame.name AS function_name,
       lead(place) OVER stack IS NULL AS innermost
FROM parts
WHERE place > 1 AND frame.name <> ''
WINDOW stack AS (PARTITION BY log_id, head_line ORDER BY place)
