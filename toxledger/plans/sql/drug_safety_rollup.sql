-- uses: aggregate_to_drugs
SELECT drug_name, adverse_event_names, ae_frequency_data, severity_grades,
    primary_toxic_organ_system, high_grade_toxicity_present, source_type, pmid_or_doi
FROM aggregate_to_drugs
