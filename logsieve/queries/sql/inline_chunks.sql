SELECT *, 'inline ' || config_id AS rule_set FROM configured_chunks
