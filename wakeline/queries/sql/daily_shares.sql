-- uses: vessel_tracks
SELECT mmsi, position_timestamp::DATE AS activity_date,
       avg((kn < 0.5)::INT) AS anchored_share, avg((kn >= 0.5 AND kn < 5)::INT) AS slow_share,
       avg((kn >= 5 AND kn < 15)::INT) AS normal_share, avg((kn >= 15)::INT) AS fast_share
FROM (SELECT *, calculated_speed_knots AS kn FROM vessel_tracks)
WHERE kn < 60
GROUP BY ALL
