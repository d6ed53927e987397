-- The gold table after a trip through CSV, where empty text becomes null.
-- uses: build_gold_table
SELECT drug_name,
    CASE WHEN COLUMNS(* EXCLUDE drug_name)::VARCHAR <> '' THEN COLUMNS(* EXCLUDE drug_name) END
FROM build_gold_table
