-- uses: scoped_checks
SELECT if(system_key IS NULL, 'lake', 'system') AS scope, system_key,
       count(*) FILTER (NOT c.passed AND severity = 'error')::INT AS failed_errors,
       count(*) FILTER (NOT c.passed AND severity = 'warn')::INT AS failed_warnings,
       coalesce(string_agg(name, ',' ORDER BY position) FILTER (NOT c.passed), '') AS failed_checks,
       failed_errors = 0 AS passed
FROM scoped_checks AS c
WHERE reported
GROUP BY system_key
