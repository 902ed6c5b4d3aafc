-- uses: detect_anomalies, vessel_tracks
WITH marks AS (
    SELECT 'anomalies' AS model, COLUMNS('^(mmsi|position_timestamp|anomaly_type)$') IS NULL FROM detect_anomalies
    UNION ALL BY NAME
    SELECT 'tracks' AS model, COLUMNS('^(mmsi|position_timestamp)$') IS NULL FROM vessel_tracks
    UNION ALL BY NAME
    SELECT 'raw' AS model, COLUMNS('^(mmsi|basedatetime|vesselname|imo|callsign|transceiverclass)$') IS NULL,
           coalesce(isnan(COLUMNS('^(lat|lon|sog|cog|heading|vesseltype|status|length|width|draft|cargo)$')), true)
    FROM ais_reports
), checked AS (
    SELECT 'anomalies' AS model, unnest(['mmsi', 'position_timestamp', 'anomaly_type']) AS column_name
    UNION ALL SELECT 'tracks', unnest(['mmsi', 'position_timestamp'])
    UNION ALL SELECT 'raw', column_name FROM (DESCRIBE ais_reports) WHERE column_name != 'ingested_at'
)
SELECT model, column_name, count(missing) AS total_rows, count(*) FILTER (missing) AS null_rows, null_rows = 0 AS passed
FROM checked
LEFT JOIN (UNPIVOT marks ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE missing) USING (model, column_name)
GROUP BY model, column_name
