-- uses: harbour_calls
SELECT a.harbour_id AS from_harbour_id, b.harbour_id AS to_harbour_id, count(*) AS passage_count,
       count(DISTINCT a.mmsi) AS vessel_count,
       median(date_diff('microsecond', a.departed_at, b.arrived_at) / 3.6e9) AS median_hours
FROM harbour_calls a JOIN harbour_calls b ON a.mmsi = b.mmsi AND b.call_no = a.call_no + 1
WHERE a.harbour_id != b.harbour_id
GROUP BY ALL
