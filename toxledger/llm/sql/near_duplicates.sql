-- uses: document_words
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(lower_words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(lower_words) - 3, 2)) IF len(lower_words) > 0
    ]) AS shingles
    FROM document_words
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
