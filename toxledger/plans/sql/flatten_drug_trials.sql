-- uses: study_conditions, study_interventions, study_publication_links
SELECT d.row_no, d.study_id, drug_name, phase, status, start_year, enrollment, title, brief_summary,
    study_type, sponsor_type, minimum_age, maximum_age, gender, disease_indications,
    condition_mesh_ids, intervention_descriptions, num_drug_arms, pmid_or_doi
FROM drugs d
LEFT JOIN study_conditions USING (study_id)
LEFT JOIN study_interventions USING (study_id)
LEFT JOIN study_publication_links USING (study_id)
LEFT JOIN (
    SELECT * FROM studies QUALIFY row_no = min(row_no) OVER (PARTITION BY study_id)
) s ON s.study_id IS NOT DISTINCT FROM d.study_id
