-- uses: transform_build_over_all_reports
SELECT * FROM transform_build_over_all_reports
