-- uses: vessel_tracks
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT [floor(lat * 100)::INT, (floor(lon * 100)::INT + 18000) % 36000 - 18000] AS cell,
           count(DISTINCT mmsi) AS vessel_count
    FROM vessel_tracks WHERE movement_classification = 'anchored'
    GROUP BY ALL HAVING vessel_count >= 2
), touching AS MATERIALIZED (
    SELECT a.cell AS other, b.cell AS beside
    FROM busy a JOIN busy b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) IN (0, 1, 35999)
), reach AS (
    SELECT cell, vessel_count, cell AS other FROM busy
    UNION
    SELECT cell, vessel_count, beside FROM reach JOIN touching USING (other)
)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, vessel_count, min(other)[1] AS cluster_y, min(other)[2] AS cluster_x,
       count(*) AS cluster_cells
FROM reach
GROUP BY cell, vessel_count
