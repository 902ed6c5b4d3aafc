-- uses: clean_reports
WITH fixes AS (
    SELECT *, row_number() OVER w AS n,
           lag(base_datetime) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM (SELECT DISTINCT mmsi, base_datetime, lat, lon FROM clean_reports WHERE lat != 0 OR lon != 0)
    WINDOW w AS (PARTITION BY mmsi ORDER BY base_datetime, lat, lon)
), jumps AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY n) AS j,
           2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
               + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS km
    FROM fixes
    WHERE km > 10 + date_diff('microsecond', t0, base_datetime) / 3.6e9 * 60 / 0.539957
), comebacks AS (
    SELECT b.mmsi, b.j,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat0) / 2) ** 2
               + cos(radians(a.lat0)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon0) / 2) ** 2))) AS off_km,
           off_km <= b.km / 10 AND a.t0 < b.base_datetime AS revisits
    FROM jumps a JOIN jumps b ON a.mmsi = b.mmsi AND b.j = a.j + 1
    WHERE off_km <= 10 + date_diff('microsecond', a.t0, b.base_datetime) / 3.6e9 * 60 / 0.539957
), glitches AS (
    SELECT mmsi, j, true AS glitch FROM comebacks c
    WHERE NOT EXISTS (FROM comebacks o WHERE o.mmsi = c.mmsi AND abs(o.j - c.j) = 1 AND o.revisits)
)
SELECT mmsi, count(*) AS jump_count, count(*) - 2 * count(glitch) AS conflict_jumps,
       min(base_datetime) AS first_jump, max(base_datetime) AS last_jump, avg(km) AS mean_jump_km
FROM jumps LEFT JOIN glitches USING (mmsi, j)
GROUP BY mmsi
HAVING conflict_jumps >= greatest(3, jump_count / 2)
