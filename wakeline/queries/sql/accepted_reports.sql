-- uses: ordered_reports
WITH RECURSIVE walk AS (
    SELECT mmsi, report_no, true AS accepted, struct_pack(base_datetime, lat, lon) AS anchor
    FROM ordered_reports WHERE report_no = 1
    UNION ALL
    SELECT p.mmsi, p.report_no,
           p.base_datetime > anchor.base_datetime
               AND 2 * 6371 * asin(sqrt(least(1, sin(radians(p.lat - anchor.lat) / 2) ** 2
                   + cos(radians(anchor.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - anchor.lon) / 2) ** 2)))
                   / (date_diff('microsecond', anchor.base_datetime, p.base_datetime) / 3.6e9) <= 200 AS reached,
           if(reached, struct_pack(p.base_datetime, p.lat, p.lon), anchor)
    FROM walk JOIN ordered_reports p ON p.mmsi = walk.mmsi AND p.report_no = walk.report_no + 1
)
SELECT mmsi, report_no, base_datetime AS position_timestamp, lat, lon, sog, cog, heading
FROM walk JOIN ordered_reports USING (mmsi, report_no)
WHERE accepted
