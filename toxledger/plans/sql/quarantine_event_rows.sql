-- uses: clean_event_rows
SELECT row_no, r.study_id, concat_ws(
    ',',
    CASE WHEN r.study_id IS NULL THEN 'no_study' END,
    CASE WHEN coalesce(ae_name_clean, '') = '' THEN 'no_name' END,
    CASE WHEN severity IS NOT NULL AND severity_grade IS NULL THEN 'bad_grade' END,
    CASE WHEN num_affected IS NOT NULL AND coalesce(affected, -1) < 0
        OR num_at_risk IS NOT NULL AND coalesce(at_risk, -1) < 0 THEN 'bad_count' END,
    CASE WHEN at_risk = 0 THEN 'zero_at_risk' END,
    CASE WHEN at_risk > 0 AND affected > at_risk THEN 'over_100' END
) AS reasons
FROM adverse_events r JOIN clean_event_rows USING (row_no)
WHERE reasons <> ''
