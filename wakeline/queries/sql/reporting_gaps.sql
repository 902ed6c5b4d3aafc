-- uses: ordered_reports
SELECT mmsi, lag(base_datetime) OVER w AS gap_start, base_datetime AS gap_end,
       date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours,
       lag(lat) OVER w AS start_lat, lag(lon) OVER w AS start_lon, lat AS end_lat, lon AS end_lon,
       2 * 6371 * asin(sqrt(least(1, sin(radians(lat - start_lat) / 2) ** 2
           + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(lon - start_lon) / 2) ** 2))) AS distance_km
FROM ordered_reports
WHERE coalesce(flag_reason, '') NOT LIKE '%zero_position%'
WINDOW w AS (PARTITION BY mmsi ORDER BY report_no)
QUALIFY gap_hours > 24
