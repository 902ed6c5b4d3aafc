-- uses: flagged_reports
SELECT mmsi, basedatetime, lat, lon, flag_reason, duplicate_count FROM flagged_reports
