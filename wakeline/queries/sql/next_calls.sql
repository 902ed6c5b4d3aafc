-- uses: vessel_tracks
WITH nearest AS (
    SELECT DISTINCT ON (mmsi, position_sequence) mmsi, position_sequence, position_timestamp, sog,
           movement_classification, harbour_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(h.lat - t.lat) / 2) ** 2
               + cos(radians(t.lat)) * cos(radians(h.lat)) * sin(radians(h.lon - t.lon) / 2) ** 2))) AS km
    FROM vessel_tracks t, harbours h
    ORDER BY mmsi, position_sequence, km, harbour_id
), calls AS (
    SELECT mmsi, harbour_id, min(position_sequence) AS first_sequence, min(position_timestamp) AS arrived_at
    FROM (SELECT *, position_sequence - rank() OVER (PARTITION BY harbour_id, mmsi ORDER BY position_sequence) AS run
          FROM nearest WHERE km <= 5)
    GROUP BY mmsi, harbour_id, run
    HAVING bool_or(movement_classification = 'anchored')
)
SELECT n.mmsi, position_sequence, if(n.mmsi % 5 = 0, 'test', 'train') AS fold, c.harbour_id,
       date_diff('microsecond', position_timestamp, arrived_at) / 3.6e9 AS hours_to_arrival,
       n.harbour_id AS nearest_harbour_id
FROM nearest n ASOF JOIN calls c ON n.mmsi = c.mmsi AND position_sequence < first_sequence
WHERE sog >= 1 AND km > 5 AND hours_to_arrival <= 24
