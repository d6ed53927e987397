WITH lines AS (
    SELECT 'studies' AS table_name, study_id, to_json(t) AS line
    FROM (SELECT * EXCLUDE row_no FROM studies) t
    UNION ALL SELECT 'drugs', study_id, to_json(t) FROM (SELECT * EXCLUDE row_no FROM drugs) t
    UNION ALL SELECT 'conditions', study_id, to_json(t) FROM (SELECT * EXCLUDE row_no FROM conditions) t
    UNION ALL SELECT 'disposition', study_id, to_json(t) FROM (SELECT * EXCLUDE row_no FROM disposition) t
    UNION ALL SELECT 'relations', study_id, to_json(t) FROM (SELECT * EXCLUDE row_no FROM relations) t
    UNION ALL SELECT 'outcomes', study_id, to_json(t) FROM (SELECT * EXCLUDE row_no FROM outcomes) t
    UNION ALL SELECT 'adverse_events', study_id, to_json(t)
    FROM (SELECT * EXCLUDE row_no FROM adverse_events) t
), ids AS (
    SELECT table_name, study_id, count(*) AS copies, count(DISTINCT line) AS different,
        study_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM studies s WHERE s.study_id = lines.study_id) AS orphan
    FROM lines GROUP BY table_name, study_id
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
    sum(if(study_id IS NULL, copies, 0))::BIGINT AS null_id_rows, count(study_id) AS study_ids,
    sum(if(orphan, copies, 0))::BIGINT AS orphan_rows, count(*) FILTER (orphan) AS orphan_ids,
    sum(copies - different)::BIGINT AS resent_rows,
    first(study_id ORDER BY copies DESC, study_id) FILTER (study_id IS NOT NULL) AS heaviest_id,
    max(copies) FILTER (study_id IS NOT NULL) AS heaviest_rows
FROM ids GROUP BY table_name
