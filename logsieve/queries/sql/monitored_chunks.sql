SELECT * REPLACE (if(usedb, rule_set, 'inline ' || config_id) AS rule_set) FROM override_chunks
