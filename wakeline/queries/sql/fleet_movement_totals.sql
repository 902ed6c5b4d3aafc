-- uses: vessel_tracks
SELECT coalesce(kind, 'all') AS vessel_type, coalesce(movement, 'all') AS movement_classification,
       count(*) AS position_count, count(DISTINCT mmsi) AS vessel_count,
       coalesce(sum(hours_since_prev_position), 0) AS total_hours,
       coalesce(sum(distance_km_from_prev), 0) AS distance_km
FROM (SELECT *, coalesce(vessel_type::VARCHAR, 'unknown') AS kind, movement_classification AS movement
      FROM vessel_tracks)
GROUP BY CUBE (kind, movement)
HAVING count(*) > 0
