-- uses: valid_requests, requested_anomalies
SELECT request_id, count(place) AS total,
       count(place) FILTER ((place - 1) // page_limit + 1 = page_no)::INT AS page_count, page_limit, page_no
FROM valid_requests LEFT JOIN requested_anomalies USING (request_id)
WHERE endpoint = 'anomalies'
GROUP BY ALL
