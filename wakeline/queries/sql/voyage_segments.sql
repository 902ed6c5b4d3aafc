-- uses: vessel_tracks
SELECT mmsi, min(position_sequence) AS first_sequence, count(*) AS leg_count,
       arg_min(prev_position_timestamp, position_sequence) AS started_at,
       arg_max(position_timestamp, position_sequence) AS ended_at,
       arg_max(lat, position_sequence) AS end_lat, arg_max(lon, position_sequence) AS end_lon,
       sum(distance_km_from_prev) AS distance_km,
       distance_km / sum(hours_since_prev_position) * 0.539957 AS mean_speed_knots
FROM (SELECT *, position_sequence - rank() OVER (PARTITION BY mmsi ORDER BY position_sequence) AS run FROM vessel_tracks
      WHERE movement_classification IN ('slow_movement', 'normal_transit', 'fast_transit', 'high_speed'))
GROUP BY mmsi, run
