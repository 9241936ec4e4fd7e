-- uses: documents
WITH ordered AS (
    SELECT system_key, feed_name, snapshot_ts, state, fetch_error, lead(snapshot_ts) OVER feed AS next_ts,
           count(*) FILTER (state = 'readable') OVER feed AS spell
    FROM documents
    WINDOW feed AS (PARTITION BY system_key, feed_name ORDER BY snapshot_ts)
)
SELECT system_key, feed_name, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS documents,
       count(fetch_error) AS fetch_failures, arg_min_null(fetch_error, snapshot_ts) AS first_error,
       arg_max_null(next_ts, snapshot_ts) AS recovered_ts
FROM ordered
WHERE state <> 'readable'
GROUP BY system_key, feed_name, spell
