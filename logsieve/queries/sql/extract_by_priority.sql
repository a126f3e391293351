-- hit_matches: priority_hit_matches
SELECT * FROM extract_messages
