-- uses: vessel_tracks
SELECT mmsi, position_timestamp::DATE AS activity_date, count(*) AS position_count,
       coalesce(sum(distance_km_from_prev), 0) AS distance_km,
       coalesce(sum(hours_since_prev_position) FILTER (movement_classification = 'anchored'), 0) AS anchored_hours,
       coalesce(sum(hours_since_prev_position) FILTER (
           movement_classification IN ('slow_movement', 'normal_transit', 'fast_transit', 'high_speed')),
           0) AS moving_hours,
       max(calculated_speed_knots) AS max_speed_knots, avg(position_quality_score) AS mean_quality,
       count(*) FILTER (has_potential_anomaly) AS suspect_positions
FROM vessel_tracks
GROUP BY ALL
