SELECT * FROM assemble_messages WHERE ends_with(split_part(message, chr(10), 1), ':')
