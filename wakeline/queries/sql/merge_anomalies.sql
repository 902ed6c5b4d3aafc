-- uses: detect_anomalies, detect_anomalies_over_all_reports
SELECT 'added' AS change_type, * FROM (FROM detect_anomalies_over_all_reports EXCEPT ALL FROM detect_anomalies)
UNION ALL
SELECT 'retracted', * FROM (FROM detect_anomalies EXCEPT ALL FROM detect_anomalies_over_all_reports)
