WITH RECURSIVE parents AS (
    SELECT study_id, arg_min(related_id, row_no) AS parent_id
    FROM relations WHERE relation_type = 'extension_of' AND study_id <> related_id GROUP BY study_id
), descendants(study_id, root_id, depth) AS (
    SELECT study_id, parent_id, 1 FROM parents WHERE parent_id NOT IN (SELECT study_id FROM parents)
    UNION ALL
    SELECT p.study_id, root_id, depth + 1 FROM descendants d JOIN parents p ON p.parent_id = d.study_id
)
SELECT study_id, parent_id, root_id, depth, root_id IS NULL AS cyclic
FROM parents LEFT JOIN descendants USING (study_id)
