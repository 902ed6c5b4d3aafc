-- uses: all_reports
SELECT ingested_at::DATE AS load_date, count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count,
       max(ingested_at) AS last_ingested_at
FROM all_reports
GROUP BY ALL
