-- uses: clean_reports, course_changes
SELECT mmsi, base_datetime AS position_timestamp, 'high_speed' AS anomaly_type, sog
FROM clean_reports WHERE sog > 60
UNION ALL BY NAME
SELECT * EXCLUDE (seconds), 'cog_jump' AS anomaly_type
FROM course_changes WHERE diff > 90 AND seconds <= 300
UNION ALL BY NAME
SELECT mmsi, base_datetime AS position_timestamp, 'duplicate_mmsi_timestamp' AS anomaly_type,
       count(*) AS duplicate_count
FROM clean_reports GROUP BY ALL HAVING count(*) > 1
