-- uses: drug_studies, reported_events
WITH triples AS (
    SELECT * FROM drug_studies JOIN reported_events USING (study_id)
), cells AS (
    SELECT drug_name, ae_name_clean, a, with_drug - a AS b, with_event - a AS c,
        (SELECT count(DISTINCT study_id) FROM triples) - with_drug - with_event + a AS d
    FROM (SELECT drug_name, ae_name_clean, count(*) AS a FROM triples GROUP BY ALL)
    JOIN (SELECT drug_name, count(DISTINCT study_id) AS with_drug FROM triples GROUP BY ALL)
        USING (drug_name)
    JOIN (SELECT ae_name_clean, count(DISTINCT study_id) AS with_event FROM triples GROUP BY ALL)
        USING (ae_name_clean)
)
SELECT drug_name, ae_name_clean, a AS both_studies, b AS drug_only, c AS event_only, d AS neither,
    (a / (a + b)) / (c / (c + d)) AS prr,
    (a + b + c + d) * pow(a * d - b * c, 2) / (a + b) / (c + d) / (a + c) / (b + d) AS chi_square
FROM cells
WHERE a >= 3 AND c >= 1 AND a * (c + d) >= 2 * c * (a + b)
