-- uses: track_points, vessel_tracks
WITH legs AS (
    SELECT b.mmsi, b.position_sequence,
           date_diff('microsecond', a.base_datetime, b.base_datetime) / 3.6e9 AS h,
           if(h IS NOT NULL, 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), NULL) AS km,
           if(h <= 24, km / nullif(h, 0) * 0.539957, NULL) AS kn,
           abs(b.sog - kn) AS sd,
           coalesce(sum(km) OVER (PARTITION BY b.mmsi ORDER BY b.position_sequence), 0) AS total_km,
           CASE WHEN h IS NULL THEN 'initial' WHEN kn IS NULL THEN 'stationary_or_gap' WHEN kn < 0.5 THEN 'anchored'
                WHEN kn < 5 THEN 'slow_movement' WHEN kn < 15 THEN 'normal_transit' WHEN kn < 25 THEN 'fast_transit'
                WHEN kn < 60 THEN 'high_speed' ELSE 'anomalous_speed' END AS movement
    FROM track_points b
    LEFT JOIN track_points a ON a.mmsi = b.mmsi AND a.position_sequence = b.position_sequence - 1
)
SELECT mmsi, position_sequence, position_timestamp,
       km AS distance_km_from_prev, kn AS calculated_speed_knots, total_km AS cumulative_distance_km,
       movement AS movement_classification,
       CASE WHEN h IS NULL THEN 0.8 WHEN h > 24 THEN 0.4 WHEN sd > 20 THEN 0.5 WHEN h <= 2 THEN 1.0
            WHEN h <= 6 THEN 0.9 ELSE 0.7 END::DOUBLE AS position_quality_score,
       coalesce(kn > 60 OR sd > 30 OR (course_change_degrees > 90 AND h <= 3e8 / 3.6e9), false)
           AS has_potential_anomaly,
       movement != vessel_tracks.movement_classification AS class_changed
FROM legs JOIN vessel_tracks USING (mmsi, position_sequence)
