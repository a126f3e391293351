SELECT *, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS signature
FROM extract_messages
