-- Each delivered chunk once, with the name of the rule set that it is scanned by.
SELECT DISTINCT *, 'catalog' AS rule_set, false AS after_silence FROM log_chunks
