-- uses: valid_requests, ordered_reports
WITH RECURSIVE fetched AS MATERIALIZED (
    SELECT request_id, max_points, base_datetime, lat, lon,
           rank() OVER (PARTITION BY request_id ORDER BY report_no) AS place
    FROM valid_requests JOIN ordered_reports USING (mmsi)
    WHERE max_points IS NOT NULL AND base_datetime BETWEEN coalesce(from_time, '-infinity')
        AND coalesce(to_time, 'infinity')
    QUALIFY place <= 5 * max_points
), walk AS (
    SELECT request_id, place, true AS accepted, struct_pack(base_datetime, lat, lon) AS anchor
    FROM fetched WHERE place = 1
    UNION ALL
    SELECT p.request_id, p.place,
           p.base_datetime > anchor.base_datetime
               AND 2 * 6371 * asin(sqrt(least(1, sin(radians(p.lat - anchor.lat) / 2) ** 2
                   + cos(radians(anchor.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - anchor.lon) / 2) ** 2)))
                   / (date_diff('microsecond', anchor.base_datetime, p.base_datetime) / 3.6e9) <= 200 AS reached,
           if(reached, struct_pack(p.base_datetime, p.lat, p.lon), anchor)
    FROM walk JOIN fetched p ON p.request_id = walk.request_id AND p.place = walk.place + 1
), survivors AS (
    SELECT *, rank() OVER (PARTITION BY request_id ORDER BY place) - 1 AS i,
           count(*) OVER (PARTITION BY request_id) AS n,
           (n + max_points - 1) // max_points AS step
    FROM walk JOIN fetched USING (request_id, place) WHERE accepted
), shown AS (
    SELECT * FROM survivors WHERE i % step = 0 OR (i = n - 1 AND i // step + 1 < max_points)
)
SELECT request_id,
       (SELECT count(*) FROM fetched WHERE fetched.request_id = r.request_id) AS fetched_points,
       coalesce(max(n), 0) AS accepted_points, count(i) AS point_count,
       min(base_datetime) AS first_time, max(base_datetime) AS last_time,
       coalesce(avg(lat), 0) AS center_lat, coalesce(avg(lon), 0) AS center_lon, if(count(i) > 0, 6, 2) AS zoom
FROM valid_requests r LEFT JOIN shown USING (request_id)
WHERE endpoint IN ('positions', 'map_preview')
GROUP BY r.request_id
