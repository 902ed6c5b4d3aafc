-- uses: clean_reports
SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, period,
       count(*) AS report_count, count(DISTINCT mmsi) AS vessel_count
FROM (SELECT *, unnest([base_datetime::DATE::VARCHAR, 'all']) AS period FROM clean_reports)
GROUP BY ALL
