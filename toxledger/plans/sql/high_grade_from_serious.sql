-- uses: resolve_drug_aliases
SELECT row_no, study_id, drug_name_clean, serious_ae_count,
    coalesce(serious_ae_count > 0, false) AS high_grade_toxicity_present
FROM resolve_drug_aliases
LEFT JOIN (
    SELECT study_id, count(*) FILTER (is_serious) AS serious_ae_count
    FROM alt_adverse_events GROUP BY study_id
) USING (study_id)
