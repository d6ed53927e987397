-- uses: derive_toxicity_profile
SELECT column_name, filled, total, filled / nullif(total, 0) * 100 AS filled_pct,
    if(filled * 20 > total, 'Phase 1', 'Phase 2') AS phase
FROM (
    UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (row_no, study_id, drug_name_clean)))
        FROM derive_toxicity_profile
    ) ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
)
