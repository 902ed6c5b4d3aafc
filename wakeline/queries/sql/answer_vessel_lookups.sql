-- uses: vessel_summary, latest_position
SELECT request_id, r.mmsi,
       CASE WHEN coalesce(r.mmsi < 1e8 OR r.mmsi >= 1e9, true) THEN 422
            WHEN coalesce(s.mmsi, p.mmsi) IS NULL THEN 404 ELSE 200 END AS status,
       s.* EXCLUDE (mmsi), p.* EXCLUDE (mmsi)
FROM api_requests r
LEFT JOIN vessel_summary s ON s.mmsi = if(endpoint = 'summary', r.mmsi, NULL)
LEFT JOIN latest_position p ON p.mmsi = if(endpoint = 'position', r.mmsi, NULL)
WHERE endpoint IN ('summary', 'position')
