-- uses: aggregate_to_drugs
SELECT * EXCLUDE (completeness_score, drug_rank) FROM aggregate_to_drugs WHERE drug_rank <= 5000
