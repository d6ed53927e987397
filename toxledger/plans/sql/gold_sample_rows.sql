-- uses: aggregate_to_drugs
SELECT * EXCLUDE (completeness_score) FROM aggregate_to_drugs WHERE drug_rank <= 50
