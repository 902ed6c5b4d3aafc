-- uses: transform_build, transform_build_over_all_reports
SELECT 'stopped' AS phase, model, row_count, vessel_count FROM transform_build WHERE model != 'cleaned'
UNION ALL
SELECT 'stopped', model, row_count, vessel_count FROM transform_build_over_all_reports WHERE model = 'cleaned'
UNION ALL
SELECT 'resumed', model, row_count, vessel_count FROM transform_build_over_all_reports
