-- uses: latest_study_records
SELECT study_id, trial_phase, current_status, sample_size, posted_at,
    CASE WHEN export = 'main' THEN 'kept'
        WHEN count(*) OVER (PARTITION BY study_id) = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM latest_study_records
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY posted_at DESC NULLS LAST, export) = 1
