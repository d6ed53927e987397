-- uses: stripped_texts, clean_names
SELECT row_no, study_id, n.drug AS drug_name_clean, rx.text AS rx_normalized_name,
    db.text AS drugbank_id_clean, drug_moa_id, drug_description,
    coalesce(lower(fda_approved) IN ('true', '1', 'yes', 'approved'), false) AS fda_approved,
    coalesce(lower(ema_approved) IN ('true', '1', 'yes', 'approved'), false) AS ema_approved,
    coalesce(lower(pmda_approved) IN ('true', '1', 'yes', 'approved'), false) AS pmda_approved
FROM drugs d
JOIN clean_names n ON n.raw = d.drug_name AND n.drug IS NOT NULL
LEFT JOIN stripped_texts rx ON rx.raw = d.rx_normalized_name
LEFT JOIN stripped_texts db ON db.raw = d.drugbank_id
