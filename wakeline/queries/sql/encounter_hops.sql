-- uses: vessel_encounters, reporting_gaps
WITH RECURSIVE reach (mmsi, hop_count, dark_mmsi) USING KEY (mmsi) AS (
    SELECT DISTINCT mmsi, 0, mmsi FROM reporting_gaps WHERE gap_hours > 72
    UNION ALL
    SELECT other, min(hop_count) + 1, min(dark_mmsi)
    FROM reach
    JOIN (SELECT unnest([mmsi_a, mmsi_b]) AS mmsi, unnest([mmsi_b, mmsi_a]) AS other FROM vessel_encounters)
        USING (mmsi)
    WHERE other NOT IN (SELECT mmsi FROM recurring.reach)
    GROUP BY other
)
SELECT * FROM reach
