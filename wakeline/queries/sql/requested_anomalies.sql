-- uses: valid_requests, detect_anomalies
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY position_timestamp DESC, e.mmsi, anomaly_type, sog, prev_cog, cur_cog) AS place,
       e.*
FROM valid_requests r
JOIN detect_anomalies e ON coalesce(e.mmsi = r.mmsi, true) AND coalesce(position_timestamp >= from_time, true)
WHERE endpoint = 'anomalies'
