-- uses: flagged_reports
SELECT mmsi,
       base_datetime,
       try_cast(try_cast(lat::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(10, 6)) AS lat,
       try_cast(try_cast(lon::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(10, 6)) AS lon,
       try_cast(try_cast(sog::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(5, 2)) AS sog,
       try_cast(try_cast(cog::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(5, 2)) AS cog,
       try_cast(round_even(heading, 0) AS INT) AS heading,
       lower(nullif(trim(vesselname, ' '), '')) AS vessel_name,
       upper(nullif(trim(callsign, ' '), '')) AS call_sign,
       nullif(regexp_extract(imo, '^ *(IMO[0-9]{7}) *$', 1), '') AS imo,
       try_cast(round_even(vesseltype, 0) AS INT) AS vessel_type,
       try_cast(round_even(status, 0) AS INT) AS status,
       try_cast(try_cast(length::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(6, 2)) AS length,
       try_cast(try_cast(width::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(5, 2)) AS width,
       try_cast(try_cast(draft::VARCHAR AS DECIMAL(38, 24)) AS DECIMAL(4, 2)) AS draft,
       nullif(try_cast(round_even(cargo, 0) AS INT), 0) AS cargo,
       nullif(trim(transceiverclass, ' '), '') AS transceiver_class,
       flag_reason,
       duplicate_count,
       flagged_reports.lon AS point_lon,
       flagged_reports.lat AS point_lat,
       ingested_at
FROM flagged_reports
