-- uses: valid_requests, requested_anomalies
SELECT requested_anomalies.*
FROM requested_anomalies JOIN valid_requests USING (request_id)
WHERE (place - 1) // page_limit + 1 = page_no
