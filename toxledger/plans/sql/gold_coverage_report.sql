-- uses: build_gold_table
WITH counts AS (
    UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(*))
        FROM (
            SELECT * REPLACE (
                nullif(fda_approved, false) AS fda_approved,
                nullif(ema_approved, false) AS ema_approved,
                nullif(pmda_approved, false) AS pmda_approved,
                nullif(is_used_in_combination, false) AS is_used_in_combination
            ) FROM build_gold_table
        )
    ) ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
), labelled AS (
    SELECT column_name, filled, total,
        round_even(filled / nullif(total, 0) * 100 * 10, 0) / 10 AS coverage_pct,
        CASE
            WHEN regexp_matches(column_name, 'dlt|_value$|_pattern$') THEN 'PHASE 2'
            WHEN regexp_matches(column_name, '^drug|^rx_|_approved$') THEN 'drugs table'
            WHEN column_name = 'disease_indications' THEN 'conditions table'
            WHEN regexp_matches(column_name, '^(dose_|routes|frequencies|is_used)')
                THEN 'dispositions (parsed)'
            WHEN regexp_matches(column_name, '^(adverse|ae|severity)_') THEN 'adverse_events table'
            WHEN contains(column_name, 'toxic') THEN 'derived (MedDRA)'
            WHEN column_name IN ('source_type', 'pmid_or_doi') THEN 'relations table'
            ELSE 'studies table'
        END AS source
    FROM counts
)
SELECT *, if(source = 'PHASE 2', 'Phase 2', 'Phase 1') AS phase,
    CASE WHEN source = 'PHASE 2' THEN 'phase2' WHEN coverage_pct > 50 THEN 'good'
        WHEN coverage_pct > 10 THEN 'mid' ELSE 'low' END AS tier
FROM labelled
