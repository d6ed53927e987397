-- uses: document_words
WITH folds AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, lower_words, xor(4294967295, list_reduce(
        flatten([[ascii(digit) >> b & 1 FOR b IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
        4294967295
    )) % 10 = 0 AS held_out
    FROM document_words
), tokens AS (
    SELECT doc_id, held_out, unnest(lower_words || [' ']) AS token FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
