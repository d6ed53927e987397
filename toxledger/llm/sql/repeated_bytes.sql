WITH places AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte,
        CASE WHEN place + 99 <= octet_length(bytes) THEN bytes[place:place + 99] END AS string
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(strlen(text))) + 1 AS place FROM documents)
), starts AS (
    SELECT doc_id, place, byte,
        string IS NOT NULL AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1
            AS repeats
    FROM places
), judged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM (
        SELECT *,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
        FROM starts
    )
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
