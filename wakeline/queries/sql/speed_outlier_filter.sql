-- uses: accepted_reports
SELECT * EXCLUDE (report_no) FROM accepted_reports
