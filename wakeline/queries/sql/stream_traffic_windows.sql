-- uses: clean_reports_over_timely_reports
SELECT time_bucket(INTERVAL 30 MINUTE, base_datetime) - to_minutes(earlier) AS window_start,
       floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon,
       count(*) AS report_count, count(DISTINCT mmsi) AS vessel_count, count(*) FILTER (sog > 60) AS high_speed_reports
FROM (SELECT *, unnest([0, 30]) AS earlier FROM clean_reports_over_timely_reports)
GROUP BY ALL
