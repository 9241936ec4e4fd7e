-- uses: run_outcomes
SELECT system_key, snapshot_ts, feed_name, reason, strlen(body) AS body_bytes
FROM (SELECT *, failed_step AS feed_name FROM run_outcomes)
LEFT JOIN documents USING (system_key, snapshot_ts, feed_name)
WHERE loading = 'at_once' AND enabled AND failed_step IS NOT NULL
