SELECT log_id, line_no, rule_id, lvl, only_matched, number_of_lines::BIGINT AS number_of_lines
FROM hit_matches
WHERE wins
