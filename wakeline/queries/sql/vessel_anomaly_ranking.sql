-- uses: clean_reports, detect_anomalies, vessel_summary
WITH fired AS (
    SELECT mmsi, position_timestamp::DATE AS event_date, count(*) AS event_count,
           count(*) FILTER (anomaly_type = 'high_speed') AS high_speed_events,
           count(*) FILTER (anomaly_type = 'cog_jump') AS cog_jump_events,
           count(*) FILTER (anomaly_type = 'duplicate_mmsi_timestamp') AS duplicate_events
    FROM detect_anomalies GROUP BY ALL
)
SELECT event_date, rank() OVER (PARTITION BY event_date ORDER BY event_count DESC, mmsi)::INT AS place, mmsi,
       vessel_name,
       event_count, high_speed_events, cog_jump_events, duplicate_events, event_count / reports AS events_per_report
FROM fired
JOIN vessel_summary USING (mmsi)
JOIN (SELECT mmsi, base_datetime::DATE AS event_date, count(*) AS reports FROM clean_reports GROUP BY ALL)
    USING (mmsi, event_date)
QUALIFY place <= 10
