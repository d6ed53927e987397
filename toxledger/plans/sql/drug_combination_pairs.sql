-- uses: drug_studies, study_event_summary
SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS shared_studies,
    count(has_high_grade) AS graded_studies, count(*) FILTER (has_high_grade) AS high_grade_studies,
    high_grade_studies / nullif(graded_studies, 0) AS high_grade_share
FROM drug_studies a JOIN drug_studies b USING (study_id) LEFT JOIN study_event_summary USING (study_id)
WHERE a.drug_name < b.drug_name
GROUP BY drug_a, drug_b HAVING count(*) >= 2
