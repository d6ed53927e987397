-- uses: study_records
SELECT row_no, study_id, trial_phase, current_status, age_range, sex, sample_size
FROM study_records WHERE export = 'second'
