-- uses: clean_reports, detect_anomalies, vessel_tracks
SELECT *, count(*) AS row_count
FROM (
    SELECT 'cleaned' AS model, 'status' AS column_name, status::VARCHAR AS bad_value
    FROM clean_reports WHERE status NOT BETWEEN 0 AND 15
    UNION ALL
    SELECT 'cleaned', 'transceiver_class', transceiver_class
    FROM clean_reports WHERE transceiver_class NOT IN ('A', 'B')
    UNION ALL
    SELECT 'anomalies', 'anomaly_type', anomaly_type
    FROM detect_anomalies WHERE anomaly_type NOT IN ('high_speed', 'cog_jump', 'duplicate_mmsi_timestamp')
    UNION ALL
    SELECT 'tracks', 'track_continuity', track_continuity FROM vessel_tracks WHERE track_continuity NOT IN (
        'first_position', 'data_gap', 'high_frequency', 'normal_frequency', 'low_frequency', 'daily_report',
        'large_gap')
    UNION ALL
    SELECT 'tracks', 'movement_classification', movement_classification
    FROM vessel_tracks WHERE movement_classification NOT IN (
        'initial', 'stationary_or_gap', 'anchored', 'slow_movement', 'normal_transit', 'fast_transit', 'high_speed',
        'anomalous_speed')
)
GROUP BY ALL
