-- uses: clean_reports_over_all_reports
SELECT * EXCLUDE (point_lon, point_lat) FROM clean_reports_over_all_reports
