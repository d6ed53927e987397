-- What every single and every joined intervention text says.
-- uses: study_interventions
WITH texts AS (
    SELECT raw, ' ' || lower(raw) || ' ' AS text
    FROM (
        SELECT intervention_name AS raw FROM disposition
        UNION SELECT intervention_descriptions FROM study_interventions
    )
), rules(kind, rule_no, label, phrases) AS (VALUES
    ('route', 1, 'IV', 'iv|intravenous|infusion'),
    ('route', 2, 'Oral', 'oral|po|tablet|capsule|orally'),
    ('route', 3, 'Subcutaneous', 'sc|subcutaneous|subq|sq'),
    ('route', 4, 'Intramuscular', 'im|intramuscular'),
    ('route', 5, 'Topical', 'topical|cream|ointment|transdermal'),
    ('route', 6, 'Intrathecal', 'intrathecal|it'),
    ('route', 7, 'Inhalation', 'inhalation|inhaled|nebulized'),
    ('schedule', 1, 'QD (daily)', 'daily|qd|once a day|q24h'),
    ('schedule', 2, 'BID', 'bid|b.i.d'),
    ('schedule', 3, 'TID', 'tid'),
    ('schedule', 4, 'Weekly', 'weekly|qw|q7d'),
    ('schedule', 5, 'Q2W', 'q2w|every 2 weeks|biweekly|every two weeks|every 14 days'),
    ('schedule', 6, 'Q3W', 'q3w|every 3 weeks|every three weeks|every 21 days'),
    ('schedule', 7, 'Q4W', 'q4w|monthly|every 4 weeks|every 28 days'),
    ('schedule', 8, 'Continuous', 'continuous|continuously'),
    ('schedule', 9, 'Single dose', 'single dose|one-time|once')
), labels AS (
    -- With every word in brackets, a phrase stands as whole words exactly where it is a substring.
    SELECT raw,
        arg_min(label, rule_no) FILTER (kind = 'route') AS route,
        arg_min(label, rule_no) FILTER (kind = 'schedule') AS frequency
    FROM (SELECT raw, regexp_replace(text, '[\pL\pN_]+', '<\0>', 'g') AS words FROM texts)
    JOIN (
        SELECT *, unnest(string_split(regexp_replace(phrases, '\w+', '<\0>', 'g'), '|')) AS phrase
        FROM rules
    ) ON contains(words, phrase)
    GROUP BY raw
), doses AS (
    SELECT raw, regexp_extract(
        text,
        '(\d+\.?\d*)[\pZ\t-\r\x1c-\x1f\x85]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)[^\pL\pN_]',
        ['amount', 'unit']
    ) AS dose
    FROM texts
)
SELECT raw, try_cast(dose.amount AS DOUBLE) AS dose_amount, nullif(dose.unit, '') AS dose_unit,
    route, frequency
FROM doses LEFT JOIN labels USING (raw)
