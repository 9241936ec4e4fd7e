WITH spellings AS (
    SELECT station_type, trim(regexp_replace(lower(station_type), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS category,
           count(DISTINCT (system_key, station_id)) AS stations, count(DISTINCT system_key) AS system_count
    FROM station_information
    WHERE station_id IS NOT NULL AND station_type IS NOT NULL
    GROUP BY station_type
)
SELECT *, first(station_type) OVER (PARTITION BY category ORDER BY stations DESC, station_type) AS preferred
FROM spellings
