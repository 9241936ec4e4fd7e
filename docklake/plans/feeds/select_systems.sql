WITH waiting AS (
    SELECT system_key, count(DISTINCT snapshot_ts) AS runs, count(DISTINCT (snapshot_ts, feed_name)) AS documents,
           min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
    FROM payloads
    GROUP BY ALL
)
SELECT system_key,
       CASE WHEN s.system_key IS NULL THEN 'unregistered'
            WHEN NOT enabled THEN 'disabled' ELSE 'enabled' END AS selection,
       coalesce(runs, 0) AS runs, coalesce(documents, 0) AS documents, first_ts, last_ts
FROM feed_systems AS s FULL JOIN waiting USING (system_key)
