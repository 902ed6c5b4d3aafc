-- uses: vessel_tracks
WITH slots AS (
    SELECT DISTINCT ON (mmsi, slot) mmsi, time_bucket(INTERVAL 10 MINUTE, position_timestamp) AS slot, lat, lon
    FROM vessel_tracks ORDER BY mmsi, slot, position_sequence DESC
)
SELECT mmsi_a, mmsi_b, count(*) AS slot_count, min(slot) AS first_slot, max(slot) AS last_slot, min(km) AS closest_km
FROM (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.slot,
             2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
      FROM slots a JOIN slots b ON a.slot = b.slot AND a.mmsi < b.mmsi)
WHERE km <= 0.5
GROUP BY ALL
