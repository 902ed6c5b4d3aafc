-- uses: detect_anomalies
WITH starts AS (
    SELECT mmsi, position_timestamp AS started_at FROM detect_anomalies
    QUALIFY coalesce(started_at > lag(started_at) OVER (PARTITION BY mmsi ORDER BY started_at) + INTERVAL 30 MINUTE,
                     true)
)
SELECT e.mmsi, started_at, max(position_timestamp) AS ended_at, count(*) AS event_count,
       string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS anomaly_types
FROM detect_anomalies e ASOF JOIN starts s ON e.mmsi = s.mmsi AND position_timestamp >= started_at
GROUP BY ALL
