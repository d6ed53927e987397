-- uses: stage_metrics, size_medians, aggregate_to_drugs, build_gold_table
WITH landed(item, row_count) AS (
    SELECT 'studies', count(*) FROM studies
    UNION ALL SELECT 'drugs', count(*) FROM drugs
    UNION ALL SELECT 'drug_moa', count(*) FROM drug_moa
    UNION ALL SELECT 'conditions', count(*) FROM conditions
    UNION ALL SELECT 'adverse_events', count(*) FROM adverse_events
    UNION ALL SELECT 'disposition', count(*) FROM disposition
    UNION ALL SELECT 'outcomes', count(*) FROM outcomes
    UNION ALL SELECT 'relations', count(*) FROM relations
    UNION ALL SELECT 'publications', count(*) FROM publications
), stages(stage, metrics) AS (VALUES
    (2, ['raw_names', 'studies', 'linked_rows']),
    (3, ['dropped_rows', 'clean_names', 'fda_approved', 'ema_approved', 'pmda_approved']),
    (4, ['nct_id', 'trial_phase', 'current_status']),
    (5, ['adverse_event_names']),
    (6, ['age_range', 'sex', 'sample_size']),
    (7, ['dose_amount', 'route', 'frequency', 'is_combination'])
), figures(stage, metric, item, amount) AS (
    SELECT 1, 'rows', item, row_count::DOUBLE FROM landed
    UNION ALL SELECT 1, 'columns', item, count(*)
        FROM landed JOIN information_schema.columns ON table_name = item GROUP BY item
    UNION ALL SELECT 2, 'rows', '', count(*) FROM flatten_drug_trials
    UNION ALL SELECT unnest(range(3, 9)), 'rows', '', (SELECT count(*) FROM enrich_drug_trials)
    UNION ALL SELECT 9, 'rows', '', count(*) FROM aggregate_to_drugs
    UNION ALL SELECT 10, 'rows', '', count(*) FROM build_gold_table
    UNION ALL SELECT stage, metric, '', amount FROM stage_metrics JOIN stages ON metric IN metrics
    UNION ALL SELECT 4, 'registry_rows', study_source, count(*) FROM enrich_drug_trials GROUP BY 3
    UNION ALL SELECT 4, 'phase_rows', trial_phase, count(*) FROM enrich_drug_trials GROUP BY 3
    UNION ALL SELECT 8, 'source_rows', source_type, count(*) FROM enrich_drug_trials GROUP BY 3
    UNION ALL SELECT 6, 'median_sample_size', '', median_sample_size FROM size_medians
)
SELECT stage::INTEGER AS stage, metric, item, amount FROM figures WHERE item IS NOT NULL
