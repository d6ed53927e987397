-- The 20 best documents for each benchmark item by BM25 in fixed point.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, max(text) FROM benchmark GROUP BY item_id
), terms AS (
    SELECT side, id, term, count(*) AS tf FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS length,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS documents, sum(tf) OVER () AS total_length
    FROM terms WHERE side = 'document'
), scores AS (
    SELECT i.id AS item_id, doc_id, sum(
        i.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * length * documents // total_length)))
    )::BIGINT AS score
    FROM terms i JOIN postings p USING (term) WHERE side = 'item' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
