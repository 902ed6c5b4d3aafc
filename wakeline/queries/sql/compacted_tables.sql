-- uses: clean_reports_over_all_reports, vessel_tracks_over_all_reports, detect_anomalies_over_all_reports
SELECT model, count(time) AS row_count, count(DISTINCT mmsi) AS vessel_count, max(time) AS last_time,
       count(*) FILTER (marked) AS marked_rows, sum(km) AS running_km, row_count AS stored_rows
FROM (SELECT unnest(['raw', 'cleaned', 'tracks', 'anomalies']) AS model)
LEFT JOIN (SELECT 'raw' AS model, mmsi, ingested_at AS time, false AS marked, NULL::DOUBLE AS km FROM all_reports
           UNION ALL
           SELECT 'cleaned', mmsi, base_datetime, flag_reason IS NOT NULL, NULL FROM clean_reports_over_all_reports
           UNION ALL
           SELECT 'tracks', mmsi, position_timestamp, has_potential_anomaly, cumulative_distance_km
           FROM vessel_tracks_over_all_reports
           UNION ALL
           SELECT 'anomalies', mmsi, position_timestamp, true, NULL
           FROM detect_anomalies_over_all_reports) USING (model)
GROUP BY model
