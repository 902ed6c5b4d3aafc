-- uses: judged_reports, flagged_reports
SELECT ingested_at::DATE AS load_date, count(*) AS raw_rows, count(reason) AS rejected_rows,
       count(*) FILTER (flag_reason LIKE '%zero_position%') AS zero_position_rows,
       count(*) FILTER (flag_reason LIKE '%missing_non_critical%') AS missing_field_rows,
       count(*) FILTER (regexp_matches(flag_reason, 'exact_duplicate|same_time_diff_position')) AS duplicate_rows,
       count(*) FILTER (reason IS NULL AND flag_reason IS NULL) AS unflagged_rows,
       count(*) FILTER (reason IS NULL AND ingested_at > base_datetime + INTERVAL 1 HOUR) AS late_rows
FROM (FROM flagged_reports UNION ALL BY NAME FROM judged_reports WHERE reason IS NOT NULL)
GROUP BY ALL
