-- uses: document_words
WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest([
            CASE WHEN i + 50 <= len(words) THEN array_to_string(words[i + 1:i + 50], ' ') END
            FOR i IN range(len(words))
        ]) AS passage
    FROM document_words
), judged AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
        FROM places
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
