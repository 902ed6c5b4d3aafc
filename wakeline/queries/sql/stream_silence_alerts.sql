-- uses: clean_reports_over_timely_reports
SELECT mmsi, base_datetime AS silent_since,
       lead(base_datetime) OVER (PARTITION BY mmsi ORDER BY base_datetime) AS resumed_at
FROM (SELECT DISTINCT mmsi, base_datetime FROM clean_reports_over_timely_reports)
QUALIFY coalesce(resumed_at, max(base_datetime) OVER ()) > silent_since + INTERVAL 24 HOUR
