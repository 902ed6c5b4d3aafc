-- uses: validate_requests
SELECT validate_requests.*, endpoint, mmsi
FROM validate_requests JOIN api_requests USING (request_id) WHERE status = 200
