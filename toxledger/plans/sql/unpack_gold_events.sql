-- uses: build_gold_table
SELECT drug_name, event_no::INTEGER AS event_no, event ->> 'name' AS ae_name,
    (event ->> 'frequency_pct')::DOUBLE AS frequency_pct, (event ->> 'grade')::BIGINT AS grade,
    (severity_grades ->> ('grade_' || grade))::BIGINT AS grade_rows
FROM (
    SELECT drug_name, severity_grades, unnest(events) AS event,
        generate_subscripts(events, 1) AS event_no
    FROM (SELECT *, json_extract(ae_frequency_data, '$[*]') AS events FROM build_gold_table)
)
