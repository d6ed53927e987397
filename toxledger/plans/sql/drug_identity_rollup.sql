-- uses: aggregate_to_drugs
SELECT drug_name, drug_moa_id, drug_description, rx_normalized_name, drugbank_id_clean,
    fda_approved, ema_approved, pmda_approved
FROM aggregate_to_drugs
