SELECT *, timezone('UTC', snapshot_ts)::DATE AS date,
       coalesce(nullif(feed_last_updated, 0), floor(epoch(snapshot_ts))::BIGINT) AS feed_stamp
FROM station_status
