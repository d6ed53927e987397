-- uses: clean_trial_info, flatten_drug_trials
SELECT (3 - grouping(study_source) - grouping(trial_phase) - grouping(start_year))::INTEGER AS detail,
    study_source, trial_phase, start_year, count(*) AS drug_rows,
    count(DISTINCT drug_name_clean) AS num_drugs, count(DISTINCT t.study_id) AS num_studies,
    count(DISTINCT t.study_id) FILTER (pmid_or_doi IS NOT NULL) AS linked_studies
FROM clean_trial_info t JOIN flatten_drug_trials USING (row_no)
GROUP BY ROLLUP (study_source, trial_phase, start_year)
HAVING count(*) > 0
