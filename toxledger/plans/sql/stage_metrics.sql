-- uses: flatten_drug_trials, enrich_drug_trials
WITH joined AS (
    SELECT count(*) AS total, count(DISTINCT drug_name) AS raw_names,
        count(DISTINCT study_id) AS studies, count(pmid_or_doi) AS linked_rows,
        count(*) - (SELECT count(*) FROM enrich_drug_trials) AS dropped_rows
    FROM flatten_drug_trials
), cleaned AS (
    SELECT count(*) AS total, count(DISTINCT drug_name_clean) AS clean_names,
        count(CASE WHEN COLUMNS('_approved$|^is_combination$') THEN 1 END),
        count(COLUMNS([
            'nct_id', 'trial_phase', 'current_status', 'adverse_event_names', 'age_range', 'sex',
            'sample_size', 'dose_amount', 'route', 'frequency'
        ]))
    FROM enrich_drug_trials
)
SELECT metric, amount, total,
    CASE WHEN metric NOT IN ('raw_names', 'studies', 'clean_names')
        THEN amount / nullif(total, 0) * 100 END AS pct
FROM (
    (UNPIVOT joined ON COLUMNS(* EXCLUDE total) INTO NAME metric VALUE amount)
    UNION ALL (UNPIVOT cleaned ON COLUMNS(* EXCLUDE total) INTO NAME metric VALUE amount)
)
