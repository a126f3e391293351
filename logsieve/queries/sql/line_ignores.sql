SELECT log_id, line_no, pattern, scope
FROM numbered_lines
JOIN regex_hits USING (context, line)
JOIN (SELECT * FROM scopes JOIN ignore_rules USING (rule_set, scope)) USING (context, regex)
