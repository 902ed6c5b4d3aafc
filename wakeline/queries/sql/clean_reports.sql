-- uses: typed_reports
SELECT * EXCLUDE (ingested_at) FROM typed_reports
