-- uses: aggregate_to_drugs
SELECT drug_name, nct_ids, trial_phases, num_trials, current_statuses, disease_indications,
    age_range, sex, total_sample_size, study_source
FROM aggregate_to_drugs
