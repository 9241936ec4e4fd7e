-- uses: zones
WITH clocks AS (
    SELECT system_key, snapshot_ts, timezone(zone, snapshot_ts) AS local_ts, local_ts::DATE AS local_date,
           hour(local_ts)::INT AS local_hour, isodow(local_ts)::INT AS local_weekday,
           date_diff('minute', timezone('UTC', snapshot_ts), local_ts)::INT AS utc_offset_minutes,
           list_contains([timezone(zone, snapshot_ts + to_minutes(m)) FOR m IN [-120, -60, -30, 30, 60, 120]], local_ts)
               AS ambiguous
    FROM (SELECT DISTINCT system_key, snapshot_ts FROM station_status) JOIN zones USING (system_key)
)
SELECT system_key, station_id, snapshot_ts, num_bikes_available, clocks.* EXCLUDE (system_key, snapshot_ts)
FROM station_status LEFT JOIN clocks USING (system_key, snapshot_ts)
