-- chunks: merged_chunks
SELECT * FROM extract_messages
