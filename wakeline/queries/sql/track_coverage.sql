-- uses: clean_reports, track_legs
WITH cleaned AS (
    SELECT mmsi, count(*) AS cleaned_rows, count(flag_reason) AS flagged_rows, max(base_datetime) AS last_seen
    FROM clean_reports GROUP BY mmsi
)
SELECT mmsi, cleaned_rows, flagged_rows, count(*) FILTER (dropped) AS gap_dropped_rows,
       count(*) FILTER (NOT dropped) AS track_rows, last_seen,
       max(position_timestamp) FILTER (NOT dropped) AS last_tracked,
       CASE WHEN last_tracked = last_seen THEN 'current' WHEN track_rows > 0 THEN 'stale' ELSE 'missing' END
           AS position_state
FROM cleaned
LEFT JOIN (SELECT *, coalesce(hours_since_prev_position > 72, false) AS dropped FROM track_legs) USING (mmsi)
GROUP BY mmsi, cleaned_rows, flagged_rows, last_seen
