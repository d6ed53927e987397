-- uses: mechanism_matches, drug_studies, study_event_summary, study_primary_organ
WITH reached AS (
    SELECT target_name, drug_name, study_id, has_high_grade, primary_toxic_organ_system AS organ
    FROM mechanism_matches
    LEFT JOIN drug_studies USING (drug_name)
    LEFT JOIN study_event_summary USING (study_id)
    LEFT JOIN study_primary_organ USING (study_id)
    WHERE target_name IS NOT NULL
), organs AS (
    SELECT target_name, organ AS main_organ_system
    FROM reached WHERE organ IS NOT NULL GROUP BY target_name, organ
    QUALIFY row_number() OVER (
        PARTITION BY target_name ORDER BY count(DISTINCT study_id) DESC, organ
    ) = 1
)
SELECT target_name, count(DISTINCT drug_name) AS num_drugs, count(DISTINCT study_id) AS num_studies,
    count(DISTINCT study_id) FILTER (has_high_grade IS NOT NULL) AS graded_studies,
    count(DISTINCT study_id) FILTER (has_high_grade) AS high_grade_studies, main_organ_system
FROM reached LEFT JOIN organs USING (target_name)
GROUP BY target_name, main_organ_system
