SELECT * EXCLUDE (t),
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                   || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
             AND t NOT LIKE '0000%'
            THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - to_minutes(CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
                                   THEN try_cast(t[-6:-4] AS INT) * 60 + try_cast(t[-6] || t[-2:] AS INT) ELSE 0 END)
       END AS base_datetime,
       CASE WHEN mmsi IS NULL THEN 'missing_mmsi'
            WHEN mmsi < 1e8 OR mmsi >= 1e9 THEN 'bad_mmsi'
            WHEN t IS NULL THEN 'missing_time'
            WHEN base_datetime IS NULL THEN 'bad_time'
            WHEN coalesce(isnan(lat) OR isnan(lon), true) THEN 'missing_position'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
       END AS reason
FROM (SELECT *, trim(basedatetime, ' ') AS t FROM ais_reports)
