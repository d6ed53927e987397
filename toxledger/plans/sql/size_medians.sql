-- uses: clean_patient_cohort, build_gold_table
SELECT
    (SELECT count(sample_size) FROM clean_patient_cohort) AS sized_rows,
    (SELECT median(sample_size) FROM clean_patient_cohort) AS median_sample_size,
    count(*) AS gold_drugs, median(num_trials) AS median_trials, max(num_trials) AS max_trials
FROM build_gold_table
