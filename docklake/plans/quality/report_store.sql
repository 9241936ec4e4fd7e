-- uses: stamped_status, check_rules
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY system_key, station_id, feed_last_updated ORDER BY snapshot_ts) AS nth
    FROM stamped_status
),
measured AS (
    SELECT timezone('UTC', midnight) AS generated_at,
           [count(*), count(*) FILTER (nth = 2), count(*) - count(station_id),
            date_diff('minute', timezone('UTC', max(snapshot_ts)), midnight), count(DISTINCT system_key)] AS figures
    FROM (SELECT DISTINCT (date + 1)::TIMESTAMP AS midnight FROM stamped_status) JOIN numbered ON date < midnight
    GROUP BY midnight
),
checks AS (
    SELECT generated_at, name, position, severity, figures[position] AS observed,
           observed BETWEEN lowest AND highest AS passed
    FROM measured JOIN check_rules ON figures[1] > 0 OR position = 1
)
SELECT *, bool_and(passed OR severity = 'warn') OVER (PARTITION BY generated_at) AS report_passed,
       generated_at = max(generated_at) OVER () AS is_latest
FROM checks
