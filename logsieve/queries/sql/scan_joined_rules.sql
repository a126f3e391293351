-- chunks: override_chunks
SELECT * FROM extract_messages
