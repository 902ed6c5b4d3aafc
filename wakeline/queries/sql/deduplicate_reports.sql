-- uses: ordered_reports
SELECT mmsi, base_datetime, lat, lon, sog, cog, heading, vessel_name, call_sign, imo, vessel_type, status,
       length, width, draft, cargo, transceiver_class, count(*) OVER (PARTITION BY mmsi, base_datetime) AS copy_count
FROM ordered_reports
QUALIFY rank() OVER (PARTITION BY mmsi, base_datetime ORDER BY lat = 0 AND lon = 0, report_no) = 1
