-- uses: scoped_checks
SELECT name, position, severity, observed, passed, detail FROM scoped_checks WHERE system_key IS NULL AND reported
