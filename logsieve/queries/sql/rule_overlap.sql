SELECT w.rule_id AS winner_id, l.rule_id AS loser_id, count(*) AS lines,
       count(DISTINCT log_id) AS logs,
       count(*) FILTER (w.start = l.start) AS tied_lines, w.lvl > l.lvl AS downgrades
FROM hit_matches w JOIN hit_matches l USING (log_id, line_no)
WHERE w.wins AND NOT l.wins
GROUP BY ALL
