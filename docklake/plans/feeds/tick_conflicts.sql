-- uses: normalize_status
WITH later AS (
    SELECT system_key, snapshot_ts, feed_stamp, station_rows, first(snapshot_ts) OVER tick AS kept_ts,
           first(station_rows) OVER tick AS kept_rows
    FROM valid_status_documents
    WINDOW tick AS (PARTITION BY system_key, date, feed_stamp ORDER BY snapshot_ts)
    QUALIFY snapshot_ts > kept_ts
),
tallies AS (
    SELECT system_key, snapshot_ts, count(*) AS n,
           json_array(station_id, num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available,
                      num_docks_disabled, is_installed, is_renting, is_returning, last_reported) AS content
    FROM normalize_status
    GROUP BY ALL
),
matches AS (
    SELECT l.system_key, l.snapshot_ts, sum(least(own.n, kept.n))::BIGINT AS shared
    FROM later AS l
    JOIN tallies AS own USING (system_key, snapshot_ts)
    JOIN tallies AS kept ON (kept.system_key, kept.snapshot_ts, kept.content) = (l.system_key, l.kept_ts, own.content)
    GROUP BY ALL
)
SELECT system_key, snapshot_ts, feed_stamp, kept_ts,
       kept_rows - coalesce(shared, 0) AS only_kept, station_rows - coalesce(shared, 0) AS only_later
FROM later LEFT JOIN matches USING (system_key, snapshot_ts)
WHERE only_kept + only_later > 0
