WITH RECURSIVE links AS (
    SELECT unnest([study_id, related_id]) AS a, unnest([related_id, study_id]) AS b
    FROM relations
    WHERE relation_type IN ('same_trial', 'extension_of', 'sibling')
        AND study_id IS NOT NULL AND related_id IS NOT NULL
), labels(study_id, family_id) USING KEY (study_id) AS (
    SELECT id, id
    FROM (SELECT study_id AS id FROM studies WHERE id IS NOT NULL UNION SELECT a FROM links)
    UNION ALL
    SELECT b, min(sender.family_id)
    FROM labels sender JOIN links ON a = sender.study_id JOIN recurring.labels own ON own.study_id = b
    WHERE sender.family_id < own.family_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM labels
