-- uses: ordered_reports
SELECT *,
       rank() OVER (PARTITION BY mmsi ORDER BY report_no) AS position_sequence,
       6378.137 * radians(lon) AS x,
       CASE WHEN abs(lat) < 90 THEN 6378.137 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM ordered_reports
WHERE flag_reason IS NULL
