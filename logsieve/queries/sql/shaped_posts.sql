SELECT task_id, pfw_attempt_id, ingest_time AS message_time, level AS message_lvl,
       0::BIGINT AS ops_message_pattern_id, text AS message,
       coalesce(log_file, 'runjob.out') AS log_file, coalesce(line_no, 0) AS log_line,
       NULL::VARCHAR AS log_id, NULL::BIGINT AS head_line, true AS complete
FROM posted_messages
