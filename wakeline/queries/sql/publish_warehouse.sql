-- uses: clean_reports, vessel_tracks, detect_anomalies
SELECT model, time::DATE AS data_date, count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count,
       TIMESTAMP '2024-03-15 05:00:00' AS built_at
FROM (SELECT 'cleaned' AS model, mmsi, base_datetime AS time FROM clean_reports
      UNION ALL SELECT 'tracks', mmsi, position_timestamp FROM vessel_tracks
      UNION ALL SELECT unnest(['anomalies', 'mart']), mmsi, position_timestamp FROM detect_anomalies)
GROUP BY model, data_date
