-- uses: ordered_reports
SELECT b.mmsi, b.base_datetime AS position_timestamp, a.cog AS prev_cog, b.cog AS cur_cog,
       if(abs(b.cog - a.cog) <= 180, abs(b.cog - a.cog), 360 - abs(b.cog - a.cog))::DECIMAL(7, 2) AS diff,
       date_diff('microsecond', a.base_datetime, b.base_datetime) / 1e6 AS seconds
FROM ordered_reports b
JOIN ordered_reports a ON a.mmsi = b.mmsi AND a.report_no = b.report_no - 1
