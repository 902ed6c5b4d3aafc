-- uses: vessel_tracks
SELECT zoom, least(floor((lon + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
       floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
       count(*) AS position_count, count(DISTINCT mmsi) AS vessel_count,
       count(*) FILTER (has_potential_anomaly) AS suspect_positions
FROM (SELECT *, unnest([2, 6, 10]) AS zoom FROM vessel_tracks WHERE abs(lat) <= 85.05)
GROUP BY ALL
