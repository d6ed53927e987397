-- Every raw text that spells a finite decimal, beside its value.
SELECT raw, value
FROM (
    SELECT raw, try_cast(regexp_extract(
        raw, '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$', 1
    ) AS DOUBLE) AS value
    FROM (
        SELECT enrollment AS raw FROM studies
        UNION SELECT unnest([severity, num_affected, num_at_risk]) FROM adverse_events
    )
)
WHERE isfinite(value)
