-- uses: clean_positions
SELECT mmsi, point_no, lat, lon,
       '<b>time</b>: ' || regexp_replace(strftime(position_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '\.0+$', '')
           || '<br><b>sog</b>: ' || coalesce(sog::VARCHAR, 'None')
           || '<br><b>cog</b>: ' || coalesce(cog::VARCHAR, 'None') AS popup,
       avg(lat) OVER (PARTITION BY mmsi) AS center_lat, avg(lon) OVER (PARTITION BY mmsi) AS center_lon, 6 AS zoom
FROM clean_positions
