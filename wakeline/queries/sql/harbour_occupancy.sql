-- uses: harbour_calls
WITH stays AS (
    SELECT harbour_id, mmsi, day, greatest(arrived_at, day) AS came, least(departed_at, day + INTERVAL 1 DAY) AS went
    FROM (SELECT *, unnest(generate_series(date_trunc('day', arrived_at), departed_at, INTERVAL 1 DAY)) AS day
          FROM harbour_calls)
)
SELECT harbour_id, day::DATE AS occupancy_date, count(DISTINCT mmsi) AS vessel_count,
       sum(date_diff('microsecond', came, went) / 3.6e9) AS vessel_hours,
       max((SELECT count(*) FROM stays b
            WHERE b.harbour_id = a.harbour_id AND b.day = a.day AND a.came BETWEEN b.came AND b.went)) AS peak_calls
FROM stays a
GROUP BY harbour_id, day
