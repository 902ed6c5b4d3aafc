-- uses: latest_position, latest_position_over_all_reports, vessel_summary_over_all_reports
SELECT s.mmsi, vessel_name, imo, call_sign, last_seen, now.* EXCLUDE (mmsi),
       CASE WHEN was.mmsi IS NULL AND now.mmsi IS NOT NULL THEN 'added'
            WHEN was.mmsi IS NOT NULL AND now.mmsi IS NULL THEN 'removed'
            WHEN now.position_timestamp > was.position_timestamp THEN 'later'
            WHEN now.position_timestamp < was.position_timestamp THEN 'earlier' ELSE 'same' END AS position_change
FROM vessel_summary_over_all_reports s
LEFT JOIN latest_position_over_all_reports now ON now.mmsi = s.mmsi
LEFT JOIN latest_position was ON was.mmsi = s.mmsi
