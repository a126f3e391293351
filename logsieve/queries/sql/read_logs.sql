WITH files AS (
    SELECT log_id, string_split(regexp_replace(file_text, '\n$', ''), chr(10)) AS parts
    FROM log_files
    WHERE file_text <> ''
)
SELECT log_id, generate_subscripts(parts, 1) AS chunk_seq, unnest(parts) AS text, task_id,
       pfw_attempt_id, execname, log_file
FROM files LEFT JOIN log_manifest USING (log_id)
