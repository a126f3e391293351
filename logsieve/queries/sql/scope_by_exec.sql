SELECT log_id, execname, rule_id, ordinal, lvl, number_of_lines, only_matched, is_traceback
FROM (SELECT DISTINCT log_id, execname, context FROM cleaned_chunks)
JOIN applying_rules USING (context)
