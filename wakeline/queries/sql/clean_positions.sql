-- uses: accepted_reports
WITH survivors AS (
    SELECT *, rank() OVER (PARTITION BY mmsi ORDER BY report_no) - 1 AS i, count(*) OVER (PARTITION BY mmsi) AS n,
           (n + 1999) // 2000 AS step
    FROM accepted_reports WHERE report_no <= 10000
)
SELECT mmsi, rank() OVER (PARTITION BY mmsi ORDER BY i) AS point_no, position_timestamp, lat, lon, sog, cog, heading
FROM survivors
WHERE i % step = 0 OR (i = n - 1 AND i // step + 1 < 2000)
