-- uses: document_words
WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM document_words
), phrases(label, phrase) AS (VALUES
    ('cc-by', ['cc', 'by']),
    ('gpl', ['general', 'public', 'license']),
    ('reserved', ['all', 'rights', 'reserved'])
), places AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM split JOIN phrases ON phrase[1] IN words
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
