-- uses: clean_event_rows, stripped_texts
WITH coded AS (
    SELECT row_no, e.study_id, ae_name_clean, nullif(text, '') AS own
    FROM clean_event_rows e
    JOIN adverse_events USING (row_no)
    LEFT JOIN stripped_texts ON raw = meddra_id
), votes AS (
    SELECT ae_name_clean AS name, own AS code, count(*) AS votes
    FROM coded WHERE ae_name_clean <> '' AND own IS NOT NULL GROUP BY ALL
), majorities AS (
    FROM votes QUALIFY 2 * votes > sum(votes) OVER (PARTITION BY name)
), favorites AS (
    FROM votes QUALIFY row_number() OVER (PARTITION BY code ORDER BY votes DESC, name) = 1
)
SELECT row_no, study_id, ae_name_clean, coalesce(own, m.code) AS event_code,
    CASE WHEN own IS NOT NULL THEN 'reported' WHEN m.code IS NOT NULL THEN 'inferred' END
        AS code_source,
    f.name AS preferred_name
FROM coded
LEFT JOIN majorities m ON m.name = ae_name_clean
LEFT JOIN favorites f ON f.code = coalesce(own, m.code)
