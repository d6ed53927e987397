SELECT study_id,
    coalesce(array_to_string(
        (list(name ORDER BY first_row) FILTER (name IS NOT NULL))[:5], ' | '
    ), '') AS intervention_descriptions,
    count(name) AS num_drug_arms
FROM (
    SELECT study_id, intervention_name AS name, min(row_no) AS first_row
    FROM disposition
    WHERE study_id IS NOT NULL AND contains(upper(intervention_type), 'DRUG')
    GROUP BY ALL
)
GROUP BY study_id
