-- uses: run_outcomes, normalize_status
SELECT *
FROM normalize_status
SEMI JOIN (FROM run_outcomes WHERE loading = 'at_once' AND enabled AND status_stored) USING (system_key, snapshot_ts)
