-- uses: study_records
SELECT e.row_no, e.study_id, reported_at, s.row_no AS study_row_no, posted_at,
    current_status AS status_at_report, sample_size AS size_at_report
FROM adverse_events e
LEFT JOIN (FROM study_records WHERE export = 'main') s ON s.study_id = e.study_id AND posted_at <= reported_at
QUALIFY row_number() OVER (PARTITION BY e.row_no ORDER BY posted_at DESC, s.row_no DESC) = 1
