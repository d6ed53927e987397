-- uses: study_event_summary
WITH pieces AS (
    SELECT study_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT study_id, regexp_split_to_array(
            lower(adverse_event_names), '[\pZ\t-\r\x1c-\x1f\x85]*;[\pZ\t-\r\x1c-\x1f\x85]*'
        ) AS parts
        FROM study_event_summary
    )
), hits AS (
    SELECT study_id, place, arg_min(organ_system, rule_no) AS organ
    FROM pieces JOIN organ_keywords ON contains(piece, keyword) GROUP BY ALL
), winners AS (
    SELECT study_id, organ FROM hits GROUP BY study_id, organ
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT study_id, organ AS primary_toxic_organ_system
FROM study_event_summary LEFT JOIN winners USING (study_id)
