SELECT r.*, NULL::BIGINT AS tid, m.opened_at AS ingest_time, 'catalog' AS rule_set,
       false AS after_silence
FROM read_logs r JOIN log_manifest m USING (log_id)
