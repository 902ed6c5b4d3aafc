-- uses: judged_reports
SELECT mmsi, basedatetime, lat, lon, ingested_at, reason FROM judged_reports WHERE reason IS NOT NULL
