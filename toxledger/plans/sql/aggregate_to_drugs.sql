-- uses: enrich_drug_trials, drug_value_lists
WITH organs AS (
    SELECT drug_name_clean AS drug_name, primary_toxic_organ_system AS organ
    FROM enrich_drug_trials WHERE organ IS NOT NULL GROUP BY drug_name, organ
    QUALIFY row_number() OVER (PARTITION BY drug_name ORDER BY count(*) DESC, organ) = 1
), totals AS (
    SELECT drug_name_clean AS drug_name,
        arg_min(COLUMNS([
            'drug_moa_id', 'drug_description', 'rx_normalized_name', 'drugbank_id_clean',
            'age_range', 'dose_unit', 'ae_frequency_data', 'severity_grades', 'dlt_description',
            'mtd_value', 'rp2d_value', 'dose_toxicity_pattern'
        ]), row_no),
        bool_or(COLUMNS([
            'fda_approved', 'ema_approved', 'pmda_approved', 'is_combination',
            'high_grade_toxicity_present', 'has_dlt'
        ])),
        count(DISTINCT study_id) AS num_trials, coalesce(sum(sample_size), 0) AS total_sample_size,
        min(dose_amount) AS low, max(dose_amount) AS high
    FROM enrich_drug_trials GROUP BY drug_name_clean
), rolled AS (
    SELECT drug_name, drug_moa_id, drug_description, rx_normalized_name,
        fda_approved, ema_approved, pmda_approved,
        array_to_string(lists['nct_id'][:15], '; ') AS nct_ids,
        array_to_string(lists['trial_phase'][:10], '; ') AS trial_phases,
        num_trials,
        array_to_string(lists['current_status'][:10], '; ') AS current_statuses,
        array_to_string(lists['disease_indications'][:15], '; ') AS disease_indications,
        age_range,
        array_to_string(lists['sex'][:5], '; ') AS sex,
        total_sample_size,
        CASE WHEN high > 0 THEN if(low = high, printf('%.1f', low), printf('%.1f - %.1f', low, high))
            END AS dose_range,
        dose_unit,
        array_to_string(lists['route'][:5], '; ') AS routes,
        array_to_string(lists['frequency'][:5], '; ') AS frequencies,
        is_combination AS is_used_in_combination,
        array_to_string(lists['adverse_event_names'][:30], '; ') AS adverse_event_names,
        ae_frequency_data, severity_grades, organ AS primary_toxic_organ_system,
        high_grade_toxicity_present, has_dlt, dlt_description, mtd_value, rp2d_value,
        dose_toxicity_pattern,
        array_to_string(lists['source_type'][:3], '; ') AS source_type,
        array_to_string(lists['pmid_or_doi'][:5], '; ') AS pmid_or_doi,
        drugbank_id_clean,
        array_to_string(lists['study_source'][:5], '; ') AS study_source
    FROM totals JOIN drug_value_lists USING (drug_name) LEFT JOIN organs USING (drug_name)
), scored AS (
    SELECT *, list_count([
        adverse_event_names, dose_range, disease_indications, primary_toxic_organ_system, nct_ids,
        trial_phases, routes, total_sample_size::VARCHAR
    ])::INTEGER AS completeness_score
    FROM rolled
)
SELECT *, row_number() OVER (ORDER BY completeness_score DESC, num_trials DESC, drug_name) AS drug_rank
FROM scored
