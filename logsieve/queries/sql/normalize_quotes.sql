SELECT * REPLACE (replace(message, '''', '''''') AS message) FROM scan_catalog_rules
UNION ALL
SELECT * EXCLUDE (log_id, head_line, complete) REPLACE (replace(message, '''', '"') AS message)
FROM shaped_posts
