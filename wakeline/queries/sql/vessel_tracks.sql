-- uses: track_points, track_legs, track_classes, track_running_metrics
SELECT mmsi, position_sequence, vessel_name, imo, vessel_type, position_timestamp, lat, lon, sog, cog, heading,
       track_legs.* EXCLUDE (mmsi, position_sequence, position_timestamp),
       track_running_metrics.* EXCLUDE (mmsi, position_sequence),
       track_classes.* EXCLUDE (mmsi, position_sequence)
FROM track_points
JOIN track_legs USING (mmsi, position_sequence)
JOIN track_running_metrics USING (mmsi, position_sequence)
JOIN track_classes USING (mmsi, position_sequence)
WHERE coalesce(hours_since_prev_position, 0) <= 72
