SELECT * FROM archive_logs
