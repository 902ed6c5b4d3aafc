-- uses: clean_reports
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT mmsi, unnest(['imo ' || nullif(imo, 'IMO0000000'), 'call sign ' || call_sign]) AS value
    FROM clean_reports
), reach AS (
    SELECT mmsi, mmsi AS other FROM uses
    UNION
    SELECT reach.mmsi, b.mmsi FROM reach JOIN uses a ON a.mmsi = other JOIN uses b USING (value)
)
SELECT mmsi, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY mmsi
