-- uses: drug_studies, clean_event_rows
SELECT drug_name,
    row_number() OVER (
        PARTITION BY drug_name
        ORDER BY num_studies DESC, max_frequency_pct DESC NULLS LAST, ae_name_clean
    )::INTEGER AS event_rank,
    ae_name_clean, num_studies, max_frequency_pct, max_grade
FROM (
    SELECT drug_name, ae_name_clean, count(DISTINCT study_id) AS num_studies,
        max(frequency_pct) AS max_frequency_pct, max(severity_grade) AS max_grade
    FROM drug_studies JOIN clean_event_rows USING (study_id)
    WHERE ae_name_clean IS NOT NULL GROUP BY ALL
)
QUALIFY event_rank <= 20
