SELECT log_id, line_no, rule_id, lvl, matched, NOT wins AS differs
FROM hit_matches
QUALIFY ordinal = min(ordinal) OVER (PARTITION BY log_id, line_no)
