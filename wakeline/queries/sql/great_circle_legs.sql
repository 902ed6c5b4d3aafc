-- uses: ordered_reports
SELECT b.mmsi, b.report_no, b.base_datetime,
       if(b.report_no > 1, 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), NULL) AS distance_km,
       distance_km / nullif(date_diff('microsecond', a.base_datetime, b.base_datetime) / 3.6e9, 0) AS speed_kph
FROM ordered_reports b
LEFT JOIN ordered_reports a ON a.mmsi = b.mmsi AND a.report_no = b.report_no - 1
