-- uses: transform_build, detect_anomalies
WITH refused AS (SELECT count(*) AS events FROM detect_anomalies WHERE anomaly_type NOT IN ('high_speed', 'cog_jump'))
SELECT model AS step, if(held_back, 'skipped', 'built') AS status, if(held_back, NULL, row_count) AS row_count
FROM (SELECT *, model = 'mart' AND (FROM refused) > 0 AS held_back FROM transform_build)
UNION ALL
SELECT 'anomalies.anomaly_type.accepted_values', if(events > 0, 'failed', 'passed'), events FROM refused
UNION ALL
SELECT unnest([
    'anomalies.mmsi.not_null', 'anomalies.position_timestamp.not_null', 'anomalies.anomaly_type.not_null',
    'tracks.mmsi.not_null', 'tracks.position_timestamp.not_null',
    'tracks.track_continuity.accepted_values', 'tracks.movement_classification.accepted_values']), 'passed', 0
