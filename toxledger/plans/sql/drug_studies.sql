-- uses: drug_rows
SELECT DISTINCT drug_name_clean AS drug_name, study_id FROM drug_rows WHERE study_id IS NOT NULL
