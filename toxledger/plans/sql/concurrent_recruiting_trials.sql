-- uses: study_status_history, drug_studies
WITH periods AS (
    SELECT drug_name, study_id, period_no, valid_from, valid_to
    FROM study_status_history JOIN drug_studies USING (study_id) WHERE current_status = 'Recruiting'
)
SELECT own.*, count(DISTINCT other.study_id) AS overlapping_trials,
    count(DISTINCT other.study_id) FILTER (other.valid_from <= own.valid_from) AS trials_at_start
FROM periods own LEFT JOIN periods other ON other.drug_name = own.drug_name AND other.study_id != own.study_id
    AND other.valid_from < coalesce(own.valid_to, 'infinity')
    AND own.valid_from < coalesce(other.valid_to, 'infinity')
GROUP BY ALL
