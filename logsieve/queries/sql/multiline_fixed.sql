SELECT m.*
FROM assemble_messages m JOIN ops_message_pattern ON id = rule_id
WHERE number_of_lines > 1 AND coalesce(only_matched, 'N') IN ('N', 'n')
