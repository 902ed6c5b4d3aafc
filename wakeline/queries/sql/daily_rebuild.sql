-- uses: clean_reports_over_loaded_reports, vessel_tracks_over_loaded_reports, detect_anomalies_over_loaded_reports
WITH cleaned AS (
    SELECT mmsi, count(*) AS cleaned_rows, count(flag_reason) AS flagged_rows, max(base_datetime) AS last_seen
    FROM clean_reports_over_loaded_reports GROUP BY mmsi
), tracks AS (
    SELECT mmsi, count(*) AS track_rows, sum(distance_km_from_prev) AS track_km
    FROM vessel_tracks_over_loaded_reports GROUP BY mmsi
), fired AS (
    SELECT mmsi,
           count(*) FILTER (anomaly_type = 'high_speed') AS high_speed_events,
           count(*) FILTER (anomaly_type = 'cog_jump') AS cog_jump_events,
           count(*) FILTER (anomaly_type = 'duplicate_mmsi_timestamp') AS duplicate_events
    FROM detect_anomalies_over_loaded_reports GROUP BY mmsi
)
SELECT cleaned.*, coalesce(COLUMNS('^track_|_events$'), 0)
FROM cleaned LEFT JOIN tracks USING (mmsi) LEFT JOIN fired USING (mmsi)
