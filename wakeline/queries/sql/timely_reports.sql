-- uses: judged_reports
SELECT * EXCLUDE (base_datetime, reason)
FROM judged_reports
WHERE reason IS NULL AND ingested_at BETWEEN base_datetime AND base_datetime + INTERVAL 1 HOUR
