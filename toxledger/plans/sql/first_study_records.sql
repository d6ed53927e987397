-- uses: study_records
SELECT * FROM study_records WHERE export = 'main'
QUALIFY row_no = min(row_no) OVER (PARTITION BY study_id)
