-- The newest record of each study in each export.
-- uses: study_records
SELECT * FROM study_records WHERE study_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY export, study_id ORDER BY posted_at DESC NULLS LAST, row_no DESC
) = 1
