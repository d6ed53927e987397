-- uses: drug_rows, study_primary_organ, study_event_summary, study_publication_links
SELECT row_no, study_id, drug_name_clean, primary_toxic_organ_system,
    has_high_grade AS high_grade_toxicity_present,
    NULL::BOOLEAN AS has_dlt, NULL::VARCHAR AS dlt_description, NULL::VARCHAR AS mtd_value,
    NULL::VARCHAR AS rp2d_value, NULL::VARCHAR AS dose_toxicity_pattern,
    if(pmid_or_doi IS NULL, 'registry_only', 'literature_linked') AS source_type, pmid_or_doi
FROM drug_rows
LEFT JOIN study_primary_organ USING (study_id)
LEFT JOIN study_event_summary USING (study_id)
LEFT JOIN study_publication_links USING (study_id)
