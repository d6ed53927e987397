-- For each drug, a map from a column's name to all its distinct values in order of appearance.
-- uses: enrich_drug_trials
WITH seen AS (
    SELECT drug_name_clean, field, value, min(row_no) AS first_row
    FROM enrich_drug_trials UNPIVOT (value FOR field IN (
        nct_id, trial_phase, current_status, disease_indications, sex, study_source, route,
        frequency, adverse_event_names, source_type, pmid_or_doi
    ))
    GROUP BY ALL
)
SELECT drug_name_clean AS drug_name, map_from_entries(list((field, items))) AS lists
FROM (SELECT drug_name_clean, field, list(value ORDER BY first_row) AS items FROM seen GROUP BY ALL)
GROUP BY drug_name_clean
