-- uses: status_deduplicated, status_local_time, status_with_details
WITH staged AS (
    SELECT system_key, station_id, snapshot_ts, num_bikes_available, copies,
           coalesce(local_date, date) AS day, local_date IS NOT NULL AS is_local,
           (list_min([num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available,
                      num_docks_disabled]) < 0
            OR num_ebikes_available > num_bikes_available
            OR num_bikes_available::BIGINT + num_docks_available > capacity
            OR is_renting AND NOT is_installed
            OR feed_last_updated > 0 AND last_reported > feed_last_updated) IS TRUE AS rejected
    FROM (SELECT *, timezone('UTC', snapshot_ts)::DATE AS date FROM status_deduplicated)
    JOIN (SELECT DISTINCT system_key, snapshot_ts, local_date FROM status_local_time) USING (system_key, snapshot_ts)
    LEFT JOIN (SELECT system_key, station_id, date, max(capacity) AS capacity FROM dated_information GROUP BY ALL)
        USING (system_key, station_id, date)
),
clean_readings AS (
    SELECT *, CASE WHEN epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER station) <= 7200e6
                   THEN bikes - lag(bikes) OVER station END AS change
    FROM (
        SELECT system_key, station_id, snapshot_ts, day, max(num_bikes_available) AS bikes
        FROM staged
        WHERE NOT rejected AND num_bikes_available BETWEEN 0 AND 254
        GROUP BY ALL
    )
    WINDOW station AS (PARTITION BY system_key, station_id ORDER BY snapshot_ts)
),
stock AS (
    SELECT system_key, station_id, day, avg(bikes) AS mean_bikes, avg((bikes = 0)::INT) AS empty_share,
           sum(change) FILTER (change > 0) AS rises, sum(-change) FILTER (change < 0) AS falls
    FROM clean_readings
    GROUP BY ALL
),
counted AS (
    SELECT system_key, station_id, day, is_local, max(snapshot_ts) AS snapshot_ts, sum(copies)::BIGINT AS raw_rows,
           count(*) FILTER (rejected) AS rejected_rows, count(*) FILTER (NOT rejected) AS clean_rows
    FROM staged
    GROUP BY ALL
)
SELECT system_key, station_id, day AS local_date, is_local, name, capacity, region_id, raw_rows, rejected_rows,
       clean_rows, mean_bikes, empty_share, coalesce(rises, 0)::BIGINT AS inflow, coalesce(falls, 0)::BIGINT AS outflow
FROM counted
JOIN (SELECT DISTINCT system_key, station_id, snapshot_ts, name, capacity, region_id FROM status_with_details)
    USING (system_key, station_id, snapshot_ts)
LEFT JOIN stock USING (system_key, station_id, day)
