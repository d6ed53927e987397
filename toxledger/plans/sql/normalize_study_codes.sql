-- uses: first_study_records
SELECT row_no, study_id, trial_phase, current_status FROM first_study_records
