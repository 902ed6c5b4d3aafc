-- uses: clean_reports
SELECT mmsi, base_datetime AS position_timestamp, sog, lat, lon FROM clean_reports WHERE sog > 60
