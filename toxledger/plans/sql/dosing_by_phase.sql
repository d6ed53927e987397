-- uses: parsed_dosages, first_study_records
SELECT trial_phase, route, frequency, dose_unit, count(*) AS arms,
    count(DISTINCT d.study_id) AS studies, min(dose_amount) AS lowest_dose, max(dose_amount) AS highest_dose
FROM disposition d
JOIN parsed_dosages ON raw = intervention_name
LEFT JOIN first_study_records s ON s.study_id = d.study_id
WHERE contains(upper(intervention_type), 'DRUG') AND dose_amount IS NOT NULL
GROUP BY ALL
