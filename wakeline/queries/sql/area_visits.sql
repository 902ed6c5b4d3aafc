-- uses: vessel_tracks
WITH edges AS (
    SELECT area_id, area_kind, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM sea_areas
    WHERE list_count([corner.lon + corner.lat FOR corner IN ring]) = len(ring)
), inside AS (
    SELECT area_id, area_kind, mmsi, position_sequence, position_timestamp, sog
    FROM (SELECT *, lon::DOUBLE AS x, lat::DOUBLE AS y FROM vessel_tracks)
    JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE x < a.lon + (y - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT area_id, mmsi, min(position_sequence) AS first_sequence, area_kind, min(position_timestamp) AS entered_at,
       max(position_timestamp) AS last_inside_at, count(*) AS position_count, max(sog) AS max_sog
FROM (SELECT *, position_sequence - rank() OVER (PARTITION BY area_id, mmsi ORDER BY position_sequence) AS run
      FROM inside)
GROUP BY area_id, area_kind, mmsi, run
