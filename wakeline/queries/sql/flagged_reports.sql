-- uses: judged_reports, duplicate_patterns
SELECT judged_reports.*,
       coalesce(record_count, 1) AS duplicate_count,
       nullif(array_to_string(list_where(
           ['zero_position', 'missing_non_critical', 'exact_duplicate', 'same_time_diff_position'],
           [lat = 0 AND lon = 0,
            list_count([vesselname, imo, callsign])
                + len([x FOR x IN [vesseltype, length, width, draft, cargo] IF NOT isnan(x)]) < 8,
            coalesce(unique_positions = 1, false),
            coalesce(unique_positions > 1, false)]), ','), '') AS flag_reason
FROM judged_reports LEFT JOIN duplicate_patterns USING (mmsi, basedatetime)
WHERE reason IS NULL
