SELECT * EXCLUDE (reject_reason) FROM stream_post_messages WHERE reject_reason IS NULL
