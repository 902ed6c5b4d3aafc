-- uses: vessel_tracks
SELECT mmsi, arg_min(prev_position_timestamp, position_sequence) AS started_at,
       arg_max(position_timestamp, position_sequence) AS ended_at,
       date_diff('microsecond', started_at, ended_at) / 3.6e9 AS stop_hours, count(*) AS leg_count,
       arg_min(lat, position_sequence) AS lat, arg_min(lon, position_sequence) AS lon
FROM (SELECT *, position_sequence - rank() OVER (PARTITION BY mmsi ORDER BY position_sequence) AS run FROM vessel_tracks
      WHERE movement_classification = 'anchored')
GROUP BY mmsi, run
HAVING stop_hours >= 0.5
