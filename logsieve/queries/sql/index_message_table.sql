SELECT after_load, m.*
FROM messages_for_tasks m
JOIN (VALUES (1, TIMESTAMP '2025-03-08'), (2, TIMESTAMP '2025-03-15'), (3, NULL))
    loads(after_load, ends) ON ends IS NULL OR message_time < ends
