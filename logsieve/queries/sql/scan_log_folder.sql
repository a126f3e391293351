-- chunks: file_chunks
SELECT * FROM accepted_messages
