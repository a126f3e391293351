-- chunks: timed_chunks
SELECT * FROM extract_messages
