-- uses: clean_drug_identity
SELECT row_no, study_id, drug_name_clean FROM clean_drug_identity
