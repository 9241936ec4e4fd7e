SELECT system_key, max(snapshot_ts) AS last_ts,
       date_diff('minute', timezone('UTC', last_ts), TIMESTAMP '2026-11-02 13:00:00') AS age_minutes,
       CASE WHEN last_ts IS NULL THEN 'silent' WHEN age_minutes > 120 THEN 'stale' ELSE 'fresh' END AS state
FROM feed_systems LEFT JOIN station_status USING (system_key)
WHERE enabled IS NOT FALSE
GROUP BY system_key
