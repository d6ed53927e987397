-- The dosed arms of each drug's studies that name the drug.
-- uses: drug_studies, parsed_dosages
SELECT drug_name, study_id, dose_unit, dose_amount
FROM drug_studies JOIN disposition USING (study_id) JOIN parsed_dosages ON raw = intervention_name
WHERE drug_name <> '' AND dose_amount > 0 AND contains(upper(intervention_type), 'DRUG')
    AND contains(lower(intervention_name), lower(drug_name))
