-- uses: drug_rows, study_interventions, parsed_dosages
SELECT row_no, study_id, drug_name_clean, dose_amount, dose_unit, route, frequency,
    coalesce(num_drug_arms > 1, false) AS is_combination,
    nullif(concat_ws(
        ', ',
        CASE WHEN dose_amount = 0 OR dose_amount >= 1e-3 AND dose_amount < 1e7
            THEN dose_amount::VARCHAR
            ELSE regexp_replace(printf('%.14e', dose_amount), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
        END || ' ' || dose_unit,
        route,
        frequency
    ), '') AS dose_summary
FROM drug_rows
LEFT JOIN study_interventions USING (study_id)
LEFT JOIN parsed_dosages ON raw = intervention_descriptions
