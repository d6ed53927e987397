-- uses: own_arms
SELECT drug_name, dose_unit, count(*) AS num_arms, count(DISTINCT study_id) AS num_studies,
    min(dose_amount) AS min_dose, median(dose_amount) AS median_dose, max(dose_amount) AS max_dose
FROM own_arms GROUP BY ALL
