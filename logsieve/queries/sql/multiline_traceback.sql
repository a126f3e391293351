SELECT *
FROM assemble_messages SEMI JOIN (FROM message_lines WHERE in_traceback) USING (log_id, head_line)
