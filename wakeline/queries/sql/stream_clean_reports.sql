-- uses: typed_reports
SELECT * EXCLUDE (flag_reason, duplicate_count, point_lon, point_lat),
       CASE WHEN ingested_at < base_datetime THEN 'early'
            WHEN ingested_at <= base_datetime + INTERVAL 1 HOUR THEN 'timely' ELSE 'late' END AS arrival
FROM typed_reports
