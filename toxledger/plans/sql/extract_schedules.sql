-- uses: parsed_dosages
SELECT row_no, study_id, frequency FROM disposition LEFT JOIN parsed_dosages ON raw = intervention_name
