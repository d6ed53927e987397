-- uses: drug_safety_rollup, drug_studies
SELECT *, drug_name IN (
    SELECT drug_name FROM drug_studies JOIN adverse_events USING (study_id)
    WHERE reported_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
) AS refreshed
FROM drug_safety_rollup
