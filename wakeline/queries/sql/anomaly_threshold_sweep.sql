-- uses: clean_reports, course_changes
SELECT 'high_speed' AS anomaly_type, threshold, 0 AS within_minutes, count(mmsi) AS event_count,
       count(DISTINCT mmsi) AS vessel_count, count(*) FILTER (sog = 102.3) AS placeholder_events
FROM (SELECT unnest([30, 40, 50, 60, 80]) AS threshold) LEFT JOIN clean_reports ON sog > threshold
GROUP BY ALL
UNION ALL
SELECT 'cog_jump', threshold, minutes, count(mmsi), count(DISTINCT mmsi),
       count(*) FILTER (prev_cog = 360 OR cur_cog = 360)
FROM (SELECT threshold, unnest([1, 5, 15]) AS minutes FROM (SELECT unnest([45, 90, 135]) AS threshold))
LEFT JOIN course_changes ON diff > threshold AND seconds <= 60 * minutes
GROUP BY ALL
