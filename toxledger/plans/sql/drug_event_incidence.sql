-- uses: drug_studies, clean_event_rows
SELECT drug_name, ae_name_clean, count(DISTINCT study_id) AS num_studies,
    sum(affected) AS total_affected, sum(at_risk) AS total_at_risk,
    total_affected / total_at_risk * 100 AS incidence_pct
FROM drug_studies JOIN clean_event_rows USING (study_id)
WHERE ae_name_clean IS NOT NULL AND at_risk > 0 AND affected BETWEEN 0 AND at_risk
GROUP BY drug_name, ae_name_clean
