-- uses: drug_studies, publication_rows, first_study_records
SELECT drug_name, related_id AS pmid_or_doi, count(DISTINCT study_id) AS num_studies,
    min(study_id) AS first_study_id,
    coalesce(bool_or(trial_phase IN ('Early I', 'I', 'I/II')), false) AS from_phase_one
FROM drug_studies JOIN publication_rows USING (study_id) LEFT JOIN first_study_records USING (study_id)
WHERE related_id <> ''
GROUP BY drug_name, related_id
