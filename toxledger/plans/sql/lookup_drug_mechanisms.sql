-- uses: drug_identity_rollup, mechanism_matches
SELECT drug_name, drugbank_id_clean, coalesce(drug_moa_id, found) AS drug_moa_id,
    CASE WHEN d.drug_moa_id IS NOT NULL THEN 'drugs' WHEN found IS NOT NULL THEN 'lookup' END
        AS moa_source,
    targets, coalesce(num_targets, 0) AS num_targets
FROM drug_identity_rollup d
LEFT JOIN (
    SELECT drug_name, arg_min(drug_moa_id, row_no) AS found,
        string_agg(DISTINCT target_name, '; ' ORDER BY target_name) AS targets,
        count(DISTINCT target_name) AS num_targets
    FROM mechanism_matches GROUP BY drug_name
) USING (drug_name)
