SELECT date_trunc('hour', ingest_time) AS hour_start, lvl, count(*) AS hits,
       max(ingest_time) AS last_seen
FROM hit_lines
GROUP BY ALL
