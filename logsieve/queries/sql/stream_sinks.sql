WITH archived AS (
    SELECT log_id, count(*) AS archived_lines, sum(length(line))::BIGINT AS archived_chars
    FROM numbered_lines
    GROUP BY ALL
), found AS (
    SELECT *, task_id IS NOT NULL AND pfw_attempt_id IS NOT NULL AS stored FROM stream_extract
)
SELECT archived.*, count(*) FILTER (stored) AS stored_messages,
       coalesce(sum(length(message)) FILTER (stored), 0)::BIGINT AS stored_chars,
       count(*) FILTER (NOT stored) AS rejected_messages,
       max(head_line) FILTER (stored) AS last_head_line
FROM archived LEFT JOIN found USING (log_id)
GROUP BY ALL
