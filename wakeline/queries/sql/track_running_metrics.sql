-- uses: track_legs, track_classes
SELECT mmsi,
       position_sequence,
       coalesce(sum(distance_km_from_prev) OVER so_far, 0) AS cumulative_distance_km,
       count(*) OVER so_far AS total_positions_in_track,
       coalesce(sum(calculated_speed_knots) OVER recent, 0) / count(*) OVER recent AS avg_speed_last_5_positions,
       avg(position_quality_score) OVER so_far AS running_track_quality_score
FROM track_legs JOIN track_classes USING (mmsi, position_sequence)
WINDOW so_far AS (PARTITION BY mmsi ORDER BY position_sequence),
       recent AS (PARTITION BY mmsi ORDER BY position_sequence ROWS 4 PRECEDING)
