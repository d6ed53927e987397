-- uses: drug_studies, stripped_texts
WITH ended AS (
    SELECT drug_name, study_id, outcome_type = 'stopped' AS stop,
        CASE WHEN stop THEN nullif(lower(text), '') END AS reason
    FROM drug_studies JOIN outcomes USING (study_id) LEFT JOIN stripped_texts ON raw = why_stopped
), reasons AS (
    SELECT drug_name, reason AS main_reason FROM ended WHERE reason IS NOT NULL GROUP BY drug_name, reason
    QUALIFY row_number() OVER (
        PARTITION BY drug_name ORDER BY count(DISTINCT study_id) DESC, reason
    ) = 1
)
SELECT drug_name, count(DISTINCT study_id) AS outcome_studies,
    count(DISTINCT study_id) FILTER (stop) AS stopped_studies,
    count(DISTINCT study_id) FILTER (reason = 'safety') AS safety_stops,
    stopped_studies / outcome_studies AS stop_share, main_reason
FROM ended LEFT JOIN reasons USING (drug_name)
GROUP BY drug_name, main_reason
