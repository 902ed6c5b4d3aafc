-- uses: vessel_tracks
SELECT a.mmsi, a.position_sequence, if(a.mmsi % 5 = 0, 'test', 'train') AS fold,
       date_diff('microsecond', a.position_timestamp, b.position_timestamp) / 1e6 AS horizon_seconds,
       b.lat AS next_lat, b.lon AS next_lon, a.lat, a.lon
FROM vessel_tracks a
JOIN vessel_tracks b ON a.mmsi = b.mmsi AND b.position_sequence = a.position_sequence + 1
WHERE a.sog >= 1 AND horizon_seconds > 0 AND horizon_seconds <= 1800
