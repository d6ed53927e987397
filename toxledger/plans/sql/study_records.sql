-- The cleaned registry records of both exports.
-- uses: stripped_texts, parsed_numbers, phase_labels, status_labels
WITH records AS (
    SELECT 'main' AS export, row_no, study_id, phase, status, minimum_age, maximum_age, gender,
        n.value AS sample_size, start_year, posted_at
    FROM studies LEFT JOIN parsed_numbers n ON n.raw = enrollment
    UNION ALL
    SELECT 'second', row_no, study_id, study_phase, overall_status, min_age, NULL, sex,
        CASE WHEN isfinite(enrollment_count) THEN enrollment_count END, NULL, posted_at
    FROM alt_studies
), ages AS (
    SELECT * FROM stripped_texts WHERE text NOT IN ('', 'nan', 'None', 'N/A')
)
SELECT export, row_no, study_id, phase, status, sample_size, start_year, posted_at,
    coalesce(p.label, phase) AS trial_phase,
    coalesce(s.label, status) AS current_status,
    nullif(concat_ws(' - ', low.text, high.text), '') AS age_range,
    CASE gender WHEN 'ALL' THEN 'All' WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female'
        ELSE gender END AS sex
FROM records
LEFT JOIN phase_labels p ON p.code = phase
LEFT JOIN status_labels s ON s.code = status
LEFT JOIN ages low ON low.raw = minimum_age
LEFT JOIN ages high ON high.raw = maximum_age
