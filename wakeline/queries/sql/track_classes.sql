-- uses: track_legs
SELECT mmsi,
       n AS position_sequence,
       CASE WHEN n = 1 THEN 'first_position' WHEN h <= 0.5 THEN 'high_frequency' WHEN h <= 2 THEN 'normal_frequency'
            WHEN h <= 6 THEN 'low_frequency' WHEN h <= 24 THEN 'daily_report' ELSE 'large_gap'
       END AS track_continuity,
       CASE WHEN n = 1 THEN 'initial' WHEN kn IS NULL THEN 'stationary_or_gap' WHEN kn < 0.5 THEN 'anchored'
            WHEN kn < 5 THEN 'slow_movement' WHEN kn < 15 THEN 'normal_transit' WHEN kn < 25 THEN 'fast_transit'
            WHEN kn < 60 THEN 'high_speed' ELSE 'anomalous_speed'
       END AS movement_classification,
       CASE WHEN n = 1 THEN 0.8 WHEN h > 24 THEN 0.4 WHEN sd > 20 THEN 0.5 WHEN h <= 2 AND km IS NOT NULL THEN 1.0
            WHEN h <= 6 THEN 0.9 ELSE 0.7
       END::DOUBLE AS position_quality_score,
       coalesce(kn > 60 OR sd > 30 OR (turn > 90 AND ended <= began + INTERVAL 300 SECOND), false)
           AS has_potential_anomaly
FROM track_legs AS leg(mmsi, n, ended, began, h, km, kn, turn, sd)
