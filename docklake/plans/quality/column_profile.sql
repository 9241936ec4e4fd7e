WITH cells AS (
    FROM (SELECT system_key, COLUMNS(* EXCLUDE (system_key, snapshot_ts, station_id))::BIGINT FROM station_status)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (system_key))))
)
SELECT system_key, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
