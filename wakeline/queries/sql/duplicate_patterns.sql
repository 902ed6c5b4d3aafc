-- uses: judged_reports
SELECT mmsi, basedatetime, sum(copies)::BIGINT AS record_count, count(*) AS unique_positions
FROM (SELECT mmsi, basedatetime, lat, lon, count(*) AS copies FROM judged_reports WHERE reason IS NULL GROUP BY ALL)
GROUP BY ALL
HAVING record_count > 1
