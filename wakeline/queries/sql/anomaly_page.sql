-- uses: detect_anomalies
SELECT row_number() OVER (ORDER BY position_timestamp DESC, mmsi, anomaly_type, sog, prev_cog, cur_cog) AS place,
       *, least(count(*) OVER (), 50)::INT AS page_count, 50 AS page_limit, 1 AS page_no, count(*) OVER () AS total
FROM detect_anomalies
QUALIFY place <= 50
