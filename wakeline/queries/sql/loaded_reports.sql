-- uses: csv_ingest
SELECT *, NULL::TIMESTAMP AS ingested_at FROM csv_ingest
