-- uses: vessel_tracks
SELECT DISTINCT ON (snapshot_time, mmsi) snapshot_time, mmsi, position_timestamp, lat, lon, sog, movement_classification
FROM (SELECT *, date_trunc('hour', position_timestamp) + to_hours(unnest(range(25))) AS snapshot_time
      FROM vessel_tracks)
WHERE snapshot_time >= position_timestamp
ORDER BY snapshot_time, mmsi, position_sequence DESC
