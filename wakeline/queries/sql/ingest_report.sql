-- uses: parsed_lines
SELECT file_name, 'loaded' AS status, count(*) FILTER (loaded) AS rows_ingested,
       count(*) FILTER (NOT loaded) AS rows_quarantined, (rows_ingested + 4999) // 5000 AS chunks_processed
FROM (SELECT DISTINCT file_name FROM ais_csv_lines) LEFT JOIN parsed_lines USING (file_name)
GROUP BY file_name
UNION ALL
SELECT 'absent.csv', 'skipped', NULL, NULL, NULL
