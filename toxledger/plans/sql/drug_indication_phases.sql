-- uses: drug_studies, first_study_records, phase_labels
SELECT drug_name, condition_mesh_id, count(*) AS num_studies,
    coalesce(sum(sample_size), 0) AS participants, min(start_year) AS first_year,
    arg_max(label, progress) AS highest_phase
FROM drug_studies
JOIN (SELECT DISTINCT study_id, condition_mesh_id FROM conditions) USING (study_id)
LEFT JOIN first_study_records USING (study_id)
LEFT JOIN (SELECT DISTINCT label, progress FROM phase_labels) ON label = trial_phase
WHERE condition_mesh_id IS NOT NULL
GROUP BY ALL
