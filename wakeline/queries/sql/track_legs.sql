-- uses: track_points
SELECT b.mmsi,
       b.position_sequence,
       b.base_datetime AS position_timestamp,
       a.base_datetime AS prev_position_timestamp,
       date_diff('microsecond', a.base_datetime, b.base_datetime) / 3.6e9 AS hours_since_prev_position,
       sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2) AS distance_km_from_prev,
       if(hours_since_prev_position <= 24, distance_km_from_prev / nullif(hours_since_prev_position, 0) * 0.539957,
          NULL)
           AS calculated_speed_knots,
       if(abs(b.cog - a.cog) <= 180, abs(b.cog - a.cog), 360 - abs(b.cog - a.cog))::DECIMAL(7, 2)
           AS course_change_degrees,
       abs(b.sog - calculated_speed_knots) AS speed_difference_knots
FROM track_points b
LEFT JOIN track_points a ON a.mmsi = b.mmsi AND a.position_sequence = b.position_sequence - 1
