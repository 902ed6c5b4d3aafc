-- uses: vessel_tracks
WITH nearest AS (
    SELECT DISTINCT ON (mmsi, position_sequence) t.*, harbour_id, harbour_name,
           2 * 6371 * asin(sqrt(least(1, sin(radians(h.lat - t.lat) / 2) ** 2
               + cos(radians(t.lat)) * cos(radians(h.lat)) * sin(radians(h.lon - t.lon) / 2) ** 2))) AS km
    FROM vessel_tracks t JOIN harbours h ON t.lat BETWEEN h.lat - 0.1 AND h.lat + 0.1
    WHERE km <= 5
    ORDER BY mmsi, position_sequence, km, harbour_id
)
SELECT mmsi, rank() OVER (PARTITION BY mmsi ORDER BY min(position_sequence)) AS call_no, harbour_id, harbour_name,
       min(position_timestamp) AS arrived_at, max(position_timestamp) AS departed_at, count(*) AS position_count
FROM (SELECT *, position_sequence - rank() OVER (PARTITION BY harbour_id, mmsi ORDER BY position_sequence) AS run
      FROM nearest)
GROUP BY mmsi, harbour_id, harbour_name, run
HAVING bool_or(movement_classification = 'anchored')
