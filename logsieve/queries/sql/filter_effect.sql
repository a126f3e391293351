SELECT seq, coalesce(sum(s.replacements), 0)::BIGINT AS replacements, count(log_id) AS chunks,
       count(DISTINCT log_id) AS logs,
       coalesce(sum(s.replacements * (length(replace_pattern) - coalesce(length(with_pattern), 0))),
                0)::BIGINT AS chars_removed
FROM ops_message_filter LEFT JOIN (FROM filter_steps WHERE replacements > 0) s USING (seq)
GROUP BY seq
