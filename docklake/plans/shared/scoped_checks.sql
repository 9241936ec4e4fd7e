-- uses: check_rules
-- The integrity checks on all status rows (null system_key) and on each system's rows.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY system_key, station_id, feed_last_updated) AS nth FROM station_status
),
measured AS (
    SELECT system_key,
           [count(*), count(*) FILTER (nth = 2), count(*) - count(station_id),
            date_diff('minute', timezone('UTC', max(snapshot_ts)), TIMESTAMP '2026-11-02 13:00:00'),
            count(DISTINCT system_key)] AS figures
    FROM numbered
    GROUP BY ROLLUP (system_key)
)
SELECT system_key, name, position, severity, figures[position] AS observed,
       (observed BETWEEN lowest AND highest) IS TRUE AS passed, detail, figures[1] > 0 OR position = 1 AS reported
FROM (SELECT *, generate_subscripts(figures, 1) AS place FROM measured) JOIN check_rules ON position = place
