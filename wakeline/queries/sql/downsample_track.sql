-- uses: ordered_reports
SELECT mmsi, report_no - 1 AS source_index, base_datetime AS position_timestamp, lat, lon, sog, cog, heading
FROM ordered_reports
JOIN (SELECT mmsi, count(*) AS n, (n + 499) // 500 AS step FROM ordered_reports GROUP BY mmsi) USING (mmsi)
WHERE source_index % step = 0 OR (report_no = n AND (n - 1) // step + 1 < 500)
