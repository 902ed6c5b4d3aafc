-- uses: detect_anomalies_over_timely_reports
SELECT mmsi, position_timestamp, duplicate_count
FROM detect_anomalies_over_timely_reports
WHERE anomaly_type = 'duplicate_mmsi_timestamp'
