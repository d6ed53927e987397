-- uses: clean_event_rows
SELECT study_id,
    coalesce(array_to_string(
        (list(name ORDER BY first_row) FILTER (name IS NOT NULL))[:30], '; '
    ), '') AS adverse_event_names,
    count(name) AS ae_count, sum(serious)::BIGINT AS serious_ae_count, bool_or(high) AS has_high_grade
FROM (
    SELECT study_id, ae_name_clean AS name, min(row_no) AS first_row,
        count(*) FILTER (is_serious) AS serious, bool_or(severity_grade >= 3) AS high
    FROM clean_event_rows WHERE study_id IS NOT NULL GROUP BY ALL
)
GROUP BY study_id
