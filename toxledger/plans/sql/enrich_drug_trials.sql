-- uses: clean_drug_identity, clean_trial_info, attach_adverse_events, clean_patient_cohort
-- uses: clean_dosage, derive_toxicity_profile, study_conditions
SELECT d.*,
    i.* EXCLUDE (row_no, study_id, drug_name_clean),
    e.* EXCLUDE (row_no, study_id, drug_name_clean, has_high_grade),
    p.* EXCLUDE (row_no, study_id, drug_name_clean),
    o.* EXCLUDE (row_no, study_id, drug_name_clean),
    t.* EXCLUDE (row_no, study_id, drug_name_clean),
    c.condition_mesh_ids
FROM clean_drug_identity d
JOIN clean_trial_info i ON i.row_no = d.row_no
JOIN attach_adverse_events e ON e.row_no = d.row_no
JOIN clean_patient_cohort p ON p.row_no = d.row_no
JOIN clean_dosage o ON o.row_no = d.row_no
JOIN derive_toxicity_profile t ON t.row_no = d.row_no
LEFT JOIN study_conditions c ON c.study_id = d.study_id
