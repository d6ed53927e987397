-- uses: drug_studies, clean_event_rows, classify_organ_systems
SELECT drug_name, organ_system, count(*) AS event_rows, count(DISTINCT study_id) AS num_studies,
    count(*) FILTER (is_serious) AS serious_rows,
    count(*) FILTER (severity_grade >= 3) AS high_grade_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY drug_name) AS organ_share
FROM drug_studies
JOIN clean_event_rows USING (study_id)
JOIN classify_organ_systems USING (ae_name_clean)
WHERE organ_system IS NOT NULL
GROUP BY drug_name, organ_system
