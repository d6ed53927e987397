WITH lines AS (
    SELECT 'studies' AS table_name, row_no, to_json(t) AS line
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(posted_at)) AS posted_at) FROM studies) t
    UNION ALL SELECT 'adverse_events', row_no, to_json(t)
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(reported_at)) AS reported_at) FROM adverse_events) t
    UNION ALL SELECT 'drugs', row_no, to_json(t) FROM drugs t
    UNION ALL SELECT 'drug_moa', row_no, to_json(t) FROM drug_moa t
    UNION ALL SELECT 'conditions', row_no, to_json(t) FROM conditions t
    UNION ALL SELECT 'disposition', row_no, to_json(t) FROM disposition t
    UNION ALL SELECT 'outcomes', row_no, to_json(t) FROM outcomes t
    UNION ALL SELECT 'relations', row_no, to_json(t) FROM relations t
), cells AS (
    SELECT table_name, row_no, unnest(map_entries(line::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM lines
)
SELECT table_name, key AS column_name, count(*) AS row_count,
    round_even((count(*) - count(value)) / count(*) * 100 * 10, 0) / 10 AS null_pct,
    count(DISTINCT value) AS nunique,
    CASE WHEN key IN ('row_no', 'start_year') THEN 'bigint'
        WHEN key IN ('posted_at', 'reported_at') THEN 'timestamp' ELSE 'string' END AS dtype,
    arg_min(value, row_no)[:100] AS sample_value
FROM cells GROUP BY table_name, key
