-- uses: required_feeds, snapshot_keys, conform_schema, stamped_status, dated_information
-- Every run of every system under three ways of loading: 'at_once' into an empty lake, 'as_landed' in daily
-- loads into an empty lake, and 'onto_history' into a lake that holds the stored tables.
WITH faults AS (
    SELECT system_key, snapshot_ts, feed_name, nullif(state, 'readable') AS unreadable,
           nullif(verdict, 'valid') AS invalid, station_rows
    FROM documents LEFT JOIN conform_schema USING (system_key, snapshot_ts, feed_name)
),
runs AS (
    SELECT system_key, snapshot_ts, timezone('UTC', snapshot_ts)::DATE AS date, load_date, feed_stamp,
           CASE WHEN d.feed_name IS NULL THEN 'no_document'
                WHEN source IS NULL THEN coalesce(d.unreadable, 'no_feed_list') END AS discovery_fault,
           CASE WHEN lacks_status THEN 'not_listed' WHEN s.feed_name IS NULL THEN 'no_document'
                ELSE s.unreadable END AS status_unusable,
           s.invalid AS status_invalid,
           CASE WHEN lacks_information THEN 'not_listed' WHEN i.feed_name IS NULL THEN 'no_document'
                ELSE coalesce(i.unreadable, i.invalid) END AS info_fault,
           s.station_rows AS status_size, i.station_rows AS info_size
    FROM (SELECT system_key, snapshot_ts, timezone('UTC', max(landed_ts))::DATE AS load_date FROM payloads GROUP BY ALL)
    LEFT JOIN (FROM faults WHERE feed_name = 'discovery') AS d USING (system_key, snapshot_ts)
    LEFT JOIN (FROM faults WHERE feed_name = 'station_status') AS s USING (system_key, snapshot_ts)
    LEFT JOIN (FROM faults WHERE feed_name = 'station_information') AS i USING (system_key, snapshot_ts)
    LEFT JOIN feed_lists USING (system_key, snapshot_ts)
    LEFT JOIN required_feeds USING (system_key, snapshot_ts)
    LEFT JOIN snapshot_keys USING (system_key, snapshot_ts)
),
queued AS (
    SELECT *, row_number() OVER (ORDER BY CASE WHEN loading = 'as_landed' THEN load_date END, snapshot_ts) AS turn,
           coalesce(discovery_fault, status_unusable) IS NULL AS has_tick
    FROM (SELECT *, unnest(['at_once', 'as_landed', 'onto_history']) AS loading FROM runs)
    LEFT JOIN (SELECT DISTINCT 'onto_history' AS loading, system_key, date, feed_stamp, true AS tick_held
               FROM stamped_status) USING (loading, system_key, date, feed_stamp)
    LEFT JOIN (SELECT DISTINCT 'onto_history' AS loading, system_key, date, true AS day_held
               FROM dated_information) USING (loading, system_key, date)
),
after_status AS (
    SELECT *,
           has_tick AND (tick_held OR turn > min(turn) FILTER (has_tick AND status_invalid IS NULL)
               OVER (PARTITION BY loading, system_key, date, feed_stamp)) IS TRUE AS status_skipped,
           has_tick AND status_invalid IS NULL AND NOT status_skipped AS status_stored,
           status_skipped OR status_stored AS goes_on
    FROM queued
),
after_information AS (
    SELECT *,
           goes_on AND (day_held OR turn > min(turn) FILTER (goes_on AND info_fault IS NULL)
               OVER (PARTITION BY loading, system_key, date)) IS TRUE AS info_skipped,
           goes_on AND info_fault IS NULL AND NOT info_skipped AS info_stored
    FROM after_status
)
SELECT loading, system_key, snapshot_ts, date, load_date, status_stored, info_stored,
       system_key IN (SELECT system_key FROM feed_systems WHERE enabled IS NOT FALSE) AS enabled,
       if(status_stored, status_size, 0)::BIGINT AS status_rows, status_skipped,
       if(info_stored, info_size, 0)::BIGINT AS info_rows, info_skipped,
       CASE WHEN discovery_fault IS NOT NULL THEN 'discovery' WHEN NOT goes_on THEN 'station_status'
            WHEN NOT (info_stored OR info_skipped) THEN 'station_information' END AS failed_step,
       CASE failed_step WHEN 'discovery' THEN discovery_fault WHEN 'station_information' THEN info_fault
            WHEN 'station_status' THEN coalesce(status_unusable, status_invalid) END AS reason
FROM after_information
