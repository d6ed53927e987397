-- uses: drug_rows, study_conditions, first_study_records
SELECT d.*, disease_indications, age_range, sex, sample_size
FROM drug_rows d
LEFT JOIN study_conditions USING (study_id)
LEFT JOIN first_study_records s ON s.study_id IS NOT DISTINCT FROM d.study_id
