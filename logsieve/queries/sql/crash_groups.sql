WITH split AS (
    SELECT *, string_split(message, chr(10)) AS parts,
           list_transform(parts, lambda part: regexp_extract(
               part, '^ *File "([^"]*)", line \d{1,9}, in (.+)$', ['path', 'name'])) AS frames,
           list_max(list_transform(frames, lambda frame, place: if(frame.name <> '', place, 0)))
               AS innermost
    FROM task_message
)
SELECT coalesce(regexp_extract(
           list_filter(parts[innermost + 1:], lambda part: regexp_matches(part, '^[A-Za-z]'))[1],
           '^[A-Za-z0-9_.]+'), '') AS exception_name,
       frames[innermost].path AS source_file, frames[innermost].name AS function_name,
       count(*) AS crashes, count(DISTINCT task_id) AS tasks, min(message_time) AS first_seen,
       max(message_time) AS last_seen
FROM split
WHERE contains(parts[1], 'Traceback') AND innermost > 1
GROUP BY ALL
