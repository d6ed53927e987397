-- uses: enrich_drug_trials, flatten_drug_trials, clean_event_rows
WITH cells AS (
    (UNPIVOT (
        SELECT study_source, primary_toxic_organ_system, trial_phase, sex,
            phase AS raw_phase, status AS raw_status
        FROM enrich_drug_trials JOIN flatten_drug_trials USING (row_no)
    ) ON COLUMNS(*) INTO NAME field_name VALUE field_value)
    UNION ALL
    (UNPIVOT (
        SELECT ae_name_clean, severity_grade::VARCHAR AS severity_grade FROM clean_event_rows
    ) ON COLUMNS(*) INTO NAME field_name VALUE field_value)
)
SELECT field_name, field_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value)::INTEGER
        AS value_rank
FROM cells GROUP BY field_name, field_value
QUALIFY field_name IN ('trial_phase', 'sex', 'severity_grade')
    OR value_rank <= if(field_name LIKE 'raw%', 15, 10)
