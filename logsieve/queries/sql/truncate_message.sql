SELECT log_id, head_line, a.message <> e.message AS was_cut, e.message
FROM assemble_messages a JOIN extract_messages e USING (log_id, head_line)
