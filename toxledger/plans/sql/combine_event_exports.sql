-- uses: event_records
SELECT study_id, sum(main)::BIGINT AS main_rows, sum(alt)::BIGINT AS alt_rows,
    coalesce(array_to_string(
        (list(name ORDER BY first_row) FILTER (name IS NOT NULL))[:30], '; '
    ), '') AS adverse_event_names,
    count(name) AS ae_count, sum(serious)::BIGINT AS serious_ae_count
FROM (
    SELECT study_id, ae_name_clean AS name, min((export = 'second', row_no)) AS first_row,
        count(*) FILTER (export = 'main') AS main, count(*) FILTER (export = 'second') AS alt,
        count(*) FILTER (is_serious) AS serious
    FROM event_records WHERE study_id IS NOT NULL GROUP BY study_id, name
)
GROUP BY study_id
