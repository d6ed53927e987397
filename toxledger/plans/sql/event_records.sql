-- The cleaned adverse events of both exports.
-- uses: clean_names, parsed_numbers
WITH parsed AS (
    SELECT 'main' AS export, row_no, study_id, adverse_event_name AS raw_name,
        a.value AS affected, r.value AS at_risk, g.value AS severity_grade,
        lower(serious) IN ('true', '1', 'yes', 'y', 'serious') AS flagged, reported_at
    FROM adverse_events
    LEFT JOIN parsed_numbers a ON a.raw = num_affected
    LEFT JOIN parsed_numbers r ON r.raw = num_at_risk
    LEFT JOIN parsed_numbers g ON g.raw = severity
    UNION ALL
    SELECT 'second', row_no, study_id, event_name, num_events,
        CASE WHEN isfinite(subjects_at_risk) THEN subjects_at_risk END, NULL, is_serious, NULL
    FROM alt_adverse_events
)
SELECT export, row_no, study_id, n.event AS ae_name_clean, affected, at_risk,
    CASE
        WHEN at_risk = 0 THEN CASE WHEN affected > 0 THEN 100 END
        WHEN affected / at_risk >= 1 THEN 100
        ELSE round_even(affected / at_risk * 100 * 100, 0) / 100
    END AS frequency_pct,
    severity_grade, coalesce(flagged, false) AS is_serious, reported_at
FROM parsed LEFT JOIN clean_names n ON n.raw = raw_name
