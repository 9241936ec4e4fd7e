WITH snapshots AS (
    SELECT DISTINCT system_key, snapshot_ts, feed_last_updated AS stamp,
           CASE WHEN stamp > 0 AND stamp < 100000000000 THEN stamp END AS seconds,
           floor(epoch(snapshot_ts))::BIGINT - seconds AS lag
    FROM station_status
)
SELECT system_key, count(*) AS snapshots, count(*) FILTER (coalesce(stamp, 0) <= 0) AS unstamped,
       count(*) FILTER (stamp >= 100000000000) AS in_millis, count(*) FILTER (lag < 0) AS ahead,
       count(*) FILTER (EXISTS (
           FROM snapshots AS e
           WHERE e.system_key = s.system_key AND e.snapshot_ts < s.snapshot_ts AND e.seconds > s.seconds
       )) AS backwards,
       median(lag)::DOUBLE AS median_lag, max(lag) AS max_lag
FROM snapshots AS s
GROUP BY system_key
