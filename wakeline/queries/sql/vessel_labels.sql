-- uses: ordered_reports
SELECT mmsi,
       CASE WHEN code = 30 THEN 'fishing' WHEN code IN (31, 32, 52) THEN 'tug' WHEN code IN (36, 37) THEN 'leisure'
            WHEN code // 10 = 4 THEN 'fast' WHEN code // 10 = 6 THEN 'passenger' WHEN code // 10 = 7 THEN 'cargo'
            WHEN code // 10 = 8 THEN 'tanker' WHEN code > 0 THEN 'other' END AS label,
       mean_draft
FROM (SELECT mmsi, arg_max(vessel_type, report_no) FILTER (vessel_type > 0) AS code,
             avg(draft) FILTER (draft > 0) AS mean_draft
      FROM ordered_reports GROUP BY mmsi)
