WITH used AS (
    SELECT request_id, endpoint, mmsi,
           endpoint IN ('positions', 'map_preview') AS draws, endpoint = 'anomalies' AS lists,
           CASE WHEN draws THEN start_text WHEN lists THEN since_text END AS from_text,
           if(draws, end_text, NULL) AS to_text,
           if(draws, coalesce(max_points, 2000), NULL) AS budget,
           if(lists, coalesce(page_limit, 50), NULL) AS size,
           if(lists, coalesce(page_no, 1), NULL) AS page
    FROM api_requests
), times AS (
    SELECT text,
           CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                       || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
                 AND t NOT LIKE '0000%'
                THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_minutes(CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
                                       THEN try_cast(t[-6:-4] AS INT) * 60 + try_cast(t[-6] || t[-2:] AS INT)
                                           ELSE 0 END)
           END AS utc
    FROM (SELECT text, trim(text, ' ') AS t FROM (SELECT from_text AS text FROM used UNION SELECT to_text FROM used))
)
SELECT request_id,
       CASE WHEN NOT (draws OR lists OR endpoint IN ('summary', 'position')) THEN 404
            WHEN coalesce(mmsi < 1e8 OR mmsi >= 1e9, NOT lists) OR budget < 1 OR budget > 10000
                 OR size < 1 OR size > 500 OR page < 1 THEN 422
            WHEN (from_text IS NOT NULL AND a.utc IS NULL) OR (to_text IS NOT NULL AND b.utc IS NULL) THEN 400
            ELSE 200 END AS status,
       if(status = 200, a.utc, NULL) AS from_time,
       if(status = 200, b.utc, NULL) AS to_time,
       if(status = 200, budget, NULL) AS max_points,
       if(status = 200, size, NULL) AS page_limit,
       if(status = 200, page, NULL) AS page_no
FROM used LEFT JOIN times a ON a.text = from_text LEFT JOIN times b ON b.text = to_text
