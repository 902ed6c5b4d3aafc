-- uses: detect_anomalies, vessel_tracks
SELECT e.mmsi, e.position_timestamp, anomaly_type, t.position_timestamp AS tracked_at, lat, lon, movement_classification
FROM detect_anomalies e
ASOF LEFT JOIN (
    SELECT DISTINCT ON (mmsi, position_timestamp) *
    FROM vessel_tracks ORDER BY mmsi, position_timestamp, position_sequence DESC
) t ON e.mmsi = t.mmsi AND e.position_timestamp >= t.position_timestamp
