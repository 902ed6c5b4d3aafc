-- uses: vessel_summary, vessel_summary_over_all_reports
SELECT now.*,
       CASE WHEN was.mmsi IS NULL THEN 'inserted' WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM vessel_summary_over_all_reports now LEFT JOIN vessel_summary was ON was.mmsi = now.mmsi
