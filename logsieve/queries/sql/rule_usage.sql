SELECT id AS rule_id,
       (SELECT count(*) FROM hit_matches h WHERE h.rule_id = id) AS matched_lines,
       (SELECT count(*) FROM hit_matches h WHERE h.rule_id = id AND wins) AS won_lines,
       (SELECT count(*) FROM assemble_messages m WHERE m.rule_id = id) AS messages,
       (SELECT count(DISTINCT log_id) FROM assemble_messages m WHERE m.rule_id = id) AS logs
FROM ops_message_pattern
