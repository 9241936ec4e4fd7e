-- uses: ingested_status, ingest_summary, check_rules
WITH keys AS (
    SELECT count(*) AS n FROM ingested_status GROUP BY system_key, station_id, feed_last_updated
),
measured AS (
    SELECT [count(*), (SELECT count(*) FROM keys WHERE n > 1), count(*) - count(station_id),
            date_diff('minute', timezone('UTC', max(snapshot_ts)), TIMESTAMP '2026-11-04 03:00:00'),
            count(DISTINCT system_key)] AS figures
    FROM ingested_status
),
checks AS (
    SELECT name, position, severity, figures[position] AS observed, observed BETWEEN lowest AND highest AS passed
    FROM measured JOIN check_rules ON figures[1] > 0 OR position = 1
)
SELECT *, (SELECT count(failed_step) FROM ingest_summary) AS failed_runs,
       bool_and(passed OR severity = 'warn') OVER () AS lake_passed
FROM checks
