WITH seen AS (
    SELECT study_id, field, value, min(row_no) AS first_row
    FROM conditions UNPIVOT (value FOR field IN (condition_name, condition_mesh_id))
    GROUP BY ALL
), lists AS (
    SELECT study_id, field, array_to_string(list(value ORDER BY first_row)[:10], '; ') AS text
    FROM seen GROUP BY study_id, field
)
SELECT study_id,
    coalesce(max(text) FILTER (field = 'condition_name'), '') AS disease_indications,
    coalesce(max(text) FILTER (field = 'condition_mesh_id'), '') AS condition_mesh_ids
FROM (SELECT DISTINCT study_id FROM conditions WHERE study_id IS NOT NULL)
LEFT JOIN lists USING (study_id)
GROUP BY study_id
