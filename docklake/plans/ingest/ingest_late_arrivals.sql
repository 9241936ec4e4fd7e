-- uses: run_outcomes
SELECT system_key, snapshot_ts, status_rows, status_skipped, info_rows, info_skipped, failed_step, load_date
FROM run_outcomes
WHERE loading = 'as_landed' AND enabled
