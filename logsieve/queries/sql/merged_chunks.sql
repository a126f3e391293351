SELECT *, coalesce('merged ' || config_id, 'catalog') AS rule_set FROM configured_chunks
