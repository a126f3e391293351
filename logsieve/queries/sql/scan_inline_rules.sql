-- chunks: inline_chunks
SELECT * FROM extract_messages
