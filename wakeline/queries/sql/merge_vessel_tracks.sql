-- uses: vessel_tracks_over_all_reports
SELECT mmsi, position_sequence, position_timestamp, lat, lon, hours_since_prev_position, distance_km_from_prev,
       calculated_speed_knots, cumulative_distance_km, total_positions_in_track, avg_speed_last_5_positions,
       running_track_quality_score, track_continuity, movement_classification, position_quality_score,
       has_potential_anomaly
FROM vessel_tracks_over_all_reports
