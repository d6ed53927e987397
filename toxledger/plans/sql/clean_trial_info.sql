-- uses: drug_rows, first_study_records
SELECT d.*, CASE WHEN d.study_id LIKE 'NCT%' THEN d.study_id END AS nct_id,
    CASE
        WHEN d.study_id IS NULL THEN 'unknown'
        WHEN d.study_id LIKE 'NCT%' THEN 'clinicaltrials.gov'
        WHEN d.study_id LIKE 'EUCTR%' THEN 'eu_clinical_trials'
        WHEN d.study_id LIKE 'JPRN%' THEN 'japan_registry'
        WHEN d.study_id LIKE 'ACTRN%' THEN 'australia_nz'
        WHEN d.study_id LIKE 'ISRCTN%' THEN 'isrctn'
        WHEN d.study_id LIKE 'ChiCTR%' THEN 'china_registry'
        WHEN d.study_id LIKE 'KCT%' THEN 'korea_registry'
        WHEN d.study_id LIKE 'CTRI%' THEN 'india_registry'
        WHEN d.study_id LIKE 'DRKS%' THEN 'german_registry'
        WHEN d.study_id LIKE 'IRCT%' THEN 'iran_registry'
        ELSE 'other'
    END AS study_source,
    trial_phase, current_status
FROM drug_rows d LEFT JOIN first_study_records s ON s.study_id IS NOT DISTINCT FROM d.study_id
