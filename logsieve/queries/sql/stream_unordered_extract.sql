SELECT * FROM extract_messages
