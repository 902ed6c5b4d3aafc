-- uses: ordered_reports
SELECT mmsi, rank() OVER (PARTITION BY mmsi ORDER BY report_no) AS point_no,
       base_datetime AS position_timestamp, lat, lon, sog, cog, heading
FROM ordered_reports
WHERE base_datetime BETWEEN TIMESTAMP '2024-03-03' AND TIMESTAMP '2024-03-12'
QUALIFY point_no <= 10000
