SELECT * FROM extract_messages WHERE complete
