-- uses: clean_event_rows
SELECT study_id, '[' || array_to_string(list(
    '{' || concat_ws(
        ',',
        CASE WHEN ae_name_clean IS NOT NULL THEN '"name":' || to_json(ae_name_clean) END,
        '"frequency_pct":' || frequency_pct,
        '"grade":' || trunc(severity_grade)::BIGINT
    ) || '}' ORDER BY frequency_pct DESC, row_no
)[:20], ',') || ']' AS ae_frequency_data
FROM clean_event_rows
WHERE study_id IS NOT NULL AND frequency_pct IS NOT NULL
GROUP BY study_id
