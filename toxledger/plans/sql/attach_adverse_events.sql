-- uses: drug_rows, study_event_summary, study_top_events, study_severity_histogram
SELECT row_no, study_id, drug_name_clean, adverse_event_names, ae_count, ae_frequency_data,
    severity_grades, serious_ae_count, has_high_grade
FROM drug_rows
LEFT JOIN study_event_summary USING (study_id)
LEFT JOIN study_top_events USING (study_id)
LEFT JOIN study_severity_histogram USING (study_id)
