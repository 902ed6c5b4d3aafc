-- uses: speed_outlier_filter
WITH legs AS (
    SELECT mmsi, position_timestamp AS t0, lat::DOUBLE AS y0, lon::DOUBLE AS x0,
           lead(t0) OVER w AS t1, lead(y0) OVER w - y0 AS dy, lead(x0) OVER w - x0 AS dx
    FROM speed_outlier_filter
    WINDOW w AS (PARTITION BY mmsi ORDER BY position_timestamp)
), between_points AS (
    SELECT mmsi, tick, date_diff('microsecond', t0, tick) / date_diff('microsecond', t0, t1) AS share,
           y0 + share * dy AS y, x0 + share * (dx - if(abs(dx) > 180, 360 * sign(dx)::INT, 0)) AS x
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, t0), t1, INTERVAL 10 MINUTE)) AS tick
          FROM legs WHERE t1 <= t0 + INTERVAL 2 HOUR)
    WHERE tick > t0
)
SELECT mmsi, t0 AS tick, y0 AS lat, x0 AS lon, false AS interpolated FROM legs WHERE epoch_us(t0) % 600000000 = 0
UNION ALL
SELECT mmsi, tick, y, x - if(abs(x) > 180, 360 * sign(x)::INT, 0), true FROM between_points
