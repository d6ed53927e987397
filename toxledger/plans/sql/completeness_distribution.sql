-- uses: aggregate_to_drugs
SELECT completeness_score, count(*) AS num_drugs, count(*) FILTER (drug_rank <= 5000) AS gold_drugs
FROM aggregate_to_drugs GROUP BY completeness_score
