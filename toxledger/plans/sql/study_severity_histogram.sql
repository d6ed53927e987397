-- uses: clean_event_rows
SELECT study_id,
    '{' || string_agg('"grade_' || grade || '":' || copies, ',' ORDER BY grade) || '}' AS severity_grades
FROM (
    SELECT study_id, trunc(severity_grade)::BIGINT AS grade, count(*) AS copies
    FROM clean_event_rows
    WHERE study_id IS NOT NULL AND severity_grade IS NOT NULL
    GROUP BY study_id, severity_grade
    QUALIFY severity_grade = max(severity_grade) OVER (PARTITION BY study_id, grade)
)
GROUP BY study_id
