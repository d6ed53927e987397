-- The words of each document, as written and with A to Z in lower case.
SELECT doc_id, text, lowered,
    regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS lower_words
FROM (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
