-- What each named rule set is made of.
SELECT unnest(['catalog', 'all enabled']) AS rule_set, NULL::BIGINT AS config_id,
       true AS catalog_patterns, true AS catalog_filters
UNION ALL
SELECT mode || ' ' || config_id, config_id, mode = 'merged', mode <> 'inline'
FROM inline_configs, (VALUES ('inline'), ('merged'), ('override')) modes(mode)
