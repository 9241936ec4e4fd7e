-- uses: run_outcomes
SELECT system_key, snapshot_ts, status_rows, status_skipped, info_rows, info_skipped, failed_step
FROM run_outcomes
WHERE loading = 'at_once' AND system_key IN ('velmora', 'oskerby', '007')
