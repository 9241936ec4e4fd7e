-- uses: readings
WITH numbered AS (
    SELECT *, count(*) FILTER (bikes > 0) OVER (PARTITION BY system_key, station_id ORDER BY snapshot_ts DESC) AS spell
    FROM readings
),
spells AS (
    SELECT system_key, station_id, empty_since,
           min(snapshot_ts) FILTER (bikes = 0 AND epoch_us(snapshot_ts) - epoch_us(empty_since) >= 7200e6) AS raised_ts,
           min(snapshot_ts) FILTER (bikes > 0) AS cleared_ts
    FROM (SELECT *, min(snapshot_ts) OVER (PARTITION BY system_key, station_id, spell) AS empty_since FROM numbered)
    GROUP BY ALL
    HAVING raised_ts IS NOT NULL
)
SELECT system_key, station_id, raised_ts AS snapshot_ts, 'raised' AS event, empty_since FROM spells
UNION ALL
SELECT system_key, station_id, cleared_ts, 'cleared', empty_since FROM spells WHERE cleared_ts IS NOT NULL
