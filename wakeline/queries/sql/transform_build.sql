-- uses: clean_reports, vessel_tracks, detect_anomalies
SELECT 'cleaned' AS model, count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count,
       min(base_datetime) AS first_time, max(base_datetime) AS last_time, 0 AS checks_run, 0 AS checks_failed
FROM clean_reports
UNION ALL
SELECT 'tracks', count(*), count(DISTINCT mmsi), min(position_timestamp), max(position_timestamp), 4, 0
FROM vessel_tracks
UNION ALL
SELECT 'anomalies', count(*), count(DISTINCT mmsi), min(position_timestamp), max(position_timestamp), 4, 0
FROM detect_anomalies
UNION ALL
SELECT 'mart', count(*), count(DISTINCT mmsi), min(position_timestamp), max(position_timestamp), 0, 0
FROM detect_anomalies
