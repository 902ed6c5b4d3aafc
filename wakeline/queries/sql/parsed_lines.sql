WITH split AS (
    SELECT file_name, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') AS quotes_closed,
           [if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
           [if(x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                     '#N/A',
                     '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, x) FOR x IN texts] AS f
    FROM ais_csv_lines
    WHERE line_no != 1 AND trim(line_text, ' ') != ''
)
SELECT file_name,
       quotes_closed AND len(f) <= 17
           AND (f[1] IS NULL OR coalesce(try_cast(f[1] AS BIGINT) = try_cast(f[1] AS DOUBLE), false))
           AND len([x FOR x IN f[1:1] || f[3:7] || f[11:16]
                    IF NOT regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]) = 0 AS loaded,
       line_text, if(quotes_closed, if(len(f) > 17, 'too_many_fields', 'bad_number'), 'unclosed_quote') AS problem,
       try_cast(f[1] AS BIGINT) AS mmsi, f[2] AS basedatetime,
       try_cast(f[3] AS DOUBLE) AS lat, try_cast(f[4] AS DOUBLE) AS lon, try_cast(f[5] AS DOUBLE) AS sog,
       try_cast(f[6] AS DOUBLE) AS cog, try_cast(f[7] AS DOUBLE) AS heading,
       f[8] AS vesselname, f[9] AS imo, f[10] AS callsign,
       try_cast(f[11] AS DOUBLE) AS vesseltype, try_cast(f[12] AS DOUBLE) AS status,
       try_cast(f[13] AS DOUBLE) AS length,
       try_cast(f[14] AS DOUBLE) AS width, try_cast(f[15] AS DOUBLE) AS draft, try_cast(f[16] AS DOUBLE) AS cargo,
       f[17] AS transceiverclass
FROM split
