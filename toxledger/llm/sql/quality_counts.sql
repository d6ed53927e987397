-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS content
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS repeated
    FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS word_no
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words || [''], '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT *,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
) LEFT JOIN repeats USING (doc_id)
