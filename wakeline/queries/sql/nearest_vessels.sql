-- uses: reporting_gaps, fleet_snapshots
WITH pairs AS (
    SELECT g.mmsi, gap_start, s.mmsi AS neighbour_mmsi, position_timestamp, lat, lon,
           2 * 6371 * asin(sqrt(least(1, sin(radians(lat::DOUBLE - start_lat) / 2) ** 2
               + cos(radians(start_lat)) * cos(radians(lat)) * sin(radians(lon::DOUBLE - start_lon) / 2) ** 2)))
               AS distance_km
    FROM reporting_gaps g JOIN fleet_snapshots s ON snapshot_time = date_trunc('hour', gap_start) AND s.mmsi != g.mmsi
)
SELECT mmsi, gap_start,
       (row_number() OVER (PARTITION BY mmsi, gap_start ORDER BY distance_km, neighbour_mmsi))::INT AS place,
       neighbour_mmsi, position_timestamp, lat, lon, distance_km
FROM pairs
QUALIFY place <= 5
