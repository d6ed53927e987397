-- Every raw text that is ever stripped, beside its form without outer white space.
SELECT raw, regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
FROM (
    SELECT unnest([drug_name, rx_normalized_name, drugbank_id]) AS raw FROM drugs
    UNION SELECT unnest([name, rxnorm_name, db_id]) FROM alt_drugs
    UNION SELECT unnest([drug_name, drugbank_id]) FROM drug_moa
    UNION SELECT unnest([minimum_age, maximum_age]) FROM studies
    UNION SELECT min_age FROM alt_studies
    UNION SELECT unnest([adverse_event_name, meddra_id]) FROM adverse_events
    UNION SELECT event_name FROM alt_adverse_events
    UNION SELECT why_stopped FROM outcomes
)
WHERE raw IS NOT NULL
