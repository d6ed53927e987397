-- The relations that count as links to publications.
WITH judged AS (
    SELECT *, regexp_matches(lower(relation_type), 'pubmed|publication|paper|reference|pmid') AS hit
    FROM relations
)
SELECT * FROM judged
WHERE study_id IS NOT NULL AND (hit OR (SELECT count(*) FILTER (hit) FROM judged) = 0)
