-- uses: speed_outlier_filter_over_timely_reports
SELECT * FROM speed_outlier_filter_over_timely_reports
