-- uses: ordered_reports
WITH filled AS (
    SELECT mmsi, report_no, base_datetime, count(*) OVER (PARTITION BY mmsi) AS reports,
           last_value(COLUMNS('^(vessel_name|call_sign|imo)$') IGNORE NULLS) OVER (PARTITION BY mmsi ORDER BY report_no)
    FROM ordered_reports
), starts AS (
    SELECT * FROM filled
    QUALIFY [vessel_name, call_sign, imo]
        IS DISTINCT FROM lag([vessel_name, call_sign, imo]) OVER (PARTITION BY mmsi ORDER BY report_no)
)
SELECT mmsi, rank() OVER w AS version_no, vessel_name, call_sign, imo, base_datetime AS valid_from,
       lead(base_datetime) OVER w AS valid_to, lead(report_no, 1, reports + 1) OVER w - report_no AS report_count
FROM starts
WINDOW w AS (PARTITION BY mmsi ORDER BY report_no)
