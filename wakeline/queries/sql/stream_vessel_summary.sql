-- uses: ordered_reports, vessel_summary
SELECT vessel_summary.*, lat, lon, report_no AS report_count
FROM vessel_summary
JOIN (SELECT DISTINCT ON (mmsi) * FROM ordered_reports ORDER BY mmsi, report_no DESC) USING (mmsi)
