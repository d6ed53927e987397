-- uses: stripped_texts, clean_names
SELECT row_no, study_id, n.drug AS drug_name_clean, rx.text AS rx_normalized_name,
    db.text AS drugbank_id_clean, moa AS drug_moa_id, NULL::VARCHAR AS drug_description,
    coalesce(fda_approved, false) AS fda_approved,
    coalesce(ema_approved <> 0, false) AS ema_approved,
    coalesce(pmda_approval <> '', false) AS pmda_approved
FROM alt_drugs d
JOIN clean_names n ON n.raw = d.name AND n.drug IS NOT NULL
LEFT JOIN stripped_texts rx ON rx.raw = d.rxnorm_name
LEFT JOIN stripped_texts db ON db.raw = d.db_id
