-- Every raw text as the name of a drug and as the name of an event.
-- uses: stripped_texts
SELECT
    raw,
    CASE WHEN title NOT IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A')
        THEN title END AS drug,
    nullif(title, 'Nan') AS event
FROM (
    SELECT raw, coalesce(array_to_string(list_transform(
        regexp_extract_all(text, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''), '') AS title
    FROM stripped_texts
)
