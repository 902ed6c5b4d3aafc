-- uses: clean_reports
SELECT *, row_number() OVER (
    PARTITION BY mmsi
    ORDER BY base_datetime, lat, lon, sog, cog, heading, vessel_name, call_sign, imo, vessel_type, status,
             length, width, draft, cargo, transceiver_class) AS report_no
FROM clean_reports
