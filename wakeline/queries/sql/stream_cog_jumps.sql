-- uses: detect_anomalies_over_timely_reports
SELECT mmsi, position_timestamp, prev_cog, cur_cog, diff
FROM detect_anomalies_over_timely_reports
WHERE anomaly_type = 'cog_jump'
