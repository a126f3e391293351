SELECT log_id, line_no, rule_id, lvl, matched, line FROM hit_matches WHERE wins
