-- uses: detect_anomalies, vessel_tracks
SELECT mmsi, count(*) FILTER (ruled AND flagged) AS both_rows, count(*) FILTER (flagged > ruled) AS flag_only_rows,
       count(*) FILTER (ruled > flagged) AS rule_only_rows, count(*) FILTER (NOT (ruled OR flagged)) AS neither_rows
FROM (
    SELECT mmsi, has_potential_anomaly AS flagged,
           EXISTS (FROM detect_anomalies e WHERE e.mmsi = t.mmsi AND e.position_timestamp = t.position_timestamp
                                             AND anomaly_type IN ('high_speed', 'cog_jump')) AS ruled
    FROM vessel_tracks t
)
GROUP BY mmsi
