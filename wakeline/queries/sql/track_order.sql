-- uses: ordered_reports
SELECT mmsi, report_no, base_datetime, lat, lon, sog, cog, heading, vessel_name FROM ordered_reports
