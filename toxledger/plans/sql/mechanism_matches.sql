-- Each drug beside each of its rows in the mechanism table.
-- uses: drug_identity_rollup, stripped_texts
SELECT d.drug_name, m.row_no, m.drug_moa_id, m.target_name
FROM drug_moa m
JOIN stripped_texts s ON s.raw = m.drugbank_id AND s.text <> ''
JOIN drug_identity_rollup d ON d.drugbank_id_clean = s.text
