SELECT DISTINCT c.*, i.config_id, coalesce(lower(i.override) = 'true', false) AS overrides,
       coalesce(m.open_mode, 'w') IN ('w', 'a') AS writable, coalesce(m.usedb, true) AS usedb,
       m.log_file IS NOT NULL AS archived, false AS after_silence
FROM log_chunks c
LEFT JOIN log_manifest m USING (log_id)
LEFT JOIN inline_configs i USING (config_id)
