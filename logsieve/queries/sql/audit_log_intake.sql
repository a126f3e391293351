WITH delivered AS (SELECT *, count(*) AS copies FROM log_chunks GROUP BY ALL)
SELECT log_id, m.log_id IS NOT NULL AS listed, file_text IS NOT NULL AS has_file,
       count(copies) AS chunks, coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       count(copies) FILTER (c.text IS NULL) AS null_texts, count(passed_seq) AS late_chunks,
       count(copies) FILTER (
           m.log_id IS NOT NULL
           AND (c.task_id, c.pfw_attempt_id, c.execname, c.log_file)
               IS DISTINCT FROM (m.task_id, m.pfw_attempt_id, m.execname, m.log_file)
       ) AS relabelled
FROM delivered c
LEFT JOIN stream_late_chunks USING (log_id, chunk_seq)
FULL JOIN log_manifest m USING (log_id)
FULL JOIN log_files USING (log_id)
GROUP BY ALL
