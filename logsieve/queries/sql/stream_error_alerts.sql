SELECT pfw_attempt_id,
       time_bucket(INTERVAL 5 MINUTE, ingest_time) - to_minutes(back) AS window_start,
       count(*) AS error_lines, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM hit_lines, (VALUES (0), (5)) shifts(back)
WHERE lvl = 1 AND pfw_attempt_id IS NOT NULL
GROUP BY ALL
HAVING error_lines >= 5
