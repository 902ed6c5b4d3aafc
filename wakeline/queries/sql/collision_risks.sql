-- uses: vessel_tracks
WITH moving AS (
    SELECT *, sog * 1.852 * sin(radians(cog)) AS u, sog * 1.852 * cos(radians(cog)) AS v
    FROM (SELECT DISTINCT ON (mmsi, slot) mmsi, time_bucket(INTERVAL 10 MINUTE, position_timestamp) AS slot,
                 position_timestamp AS t, lat::DOUBLE AS lat, lon::DOUBLE AS lon, sog::DOUBLE AS sog, cog
          FROM vessel_tracks ORDER BY mmsi, slot, position_sequence DESC)
    WHERE sog BETWEEN 1 AND 60 AND cog >= 0 AND cog < 360
), pairs AS (
    SELECT a.slot, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, b.u - a.u AS du, b.v - a.v AS dv,
           date_diff('microsecond', a.t, b.t) / 3.6e9 AS lead,
           6371 * radians((b.lon - a.lon + 540) % 360 - 180) * cos(radians((a.lat + b.lat) / 2))
               - lead * if(lead > 0, a.u, b.u) AS x,
           6371 * radians(b.lat - a.lat) - lead * if(lead > 0, a.v, b.v) AS y
    FROM moving a JOIN moving b ON a.slot = b.slot AND a.mmsi < b.mmsi
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 20
)
SELECT slot AS slot_start, mmsi_a, mmsi_b, sqrt(du * du + dv * dv) AS relative_kph,
       abs(x * dv - y * du) / relative_kph AS closest_km,
       -60 * (x * du + y * dv) / relative_kph ** 2 AS minutes_to_closest
FROM pairs
WHERE relative_kph >= 5 AND closest_km <= 0.5 AND minutes_to_closest > 0 AND minutes_to_closest <= 30
