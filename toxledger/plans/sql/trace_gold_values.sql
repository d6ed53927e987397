-- uses: build_gold_table, enrich_drug_trials
WITH published AS (
    UNPIVOT build_gold_table
    ON drug_moa_id, drug_description, rx_normalized_name, drugbank_id_clean, age_range, dose_unit,
        ae_frequency_data, severity_grades
    INTO NAME column_name VALUE gold_value
), candidates AS (
    SELECT drug_name_clean AS drug_name, column_name, candidate, row_no, study_id,
        count(*) OVER (PARTITION BY drug_name_clean, column_name, candidate) AS copies
    FROM (
        UNPIVOT enrich_drug_trials
        ON drug_moa_id, drug_description, rx_normalized_name, drugbank_id_clean, age_range, dose_unit,
            ae_frequency_data, severity_grades
        INTO NAME column_name VALUE candidate
    )
)
SELECT drug_name, column_name, gold_value, min(row_no) AS source_row_no,
    first(study_id ORDER BY row_no) AS source_study_id, count(*) AS candidate_rows,
    count(*) FILTER (candidate = gold_value) AS agreeing_rows, count(DISTINCT candidate) AS distinct_values,
    first(candidate ORDER BY copies DESC, row_no) AS commonest_value
FROM published JOIN candidates USING (drug_name, column_name)
GROUP BY ALL
