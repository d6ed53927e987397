-- uses: reported_events
WITH singles AS (
    SELECT ae_name_clean AS name, count(*) AS studies,
        (SELECT count(DISTINCT study_id) FROM reported_events) AS total
    FROM reported_events GROUP BY name
), held AS (
    SELECT study_id, name, studies / total AS share, total
    FROM reported_events JOIN singles ON name = ae_name_clean
    WHERE studies >= 3 AND studies * 100 >= total
), sets AS (
    SELECT a.name AS event_a, b.name AS event_b, NULL AS event_c, a.share * b.share AS expected, a.total
    FROM held a JOIN held b ON a.study_id = b.study_id AND a.name < b.name
    UNION ALL
    SELECT a.name, b.name, c.name, a.share * b.share * c.share, a.total
    FROM held a
    JOIN held b ON a.study_id = b.study_id AND a.name < b.name
    JOIN held c ON a.study_id = c.study_id AND b.name < c.name
)
SELECT event_a, event_b, event_c, count(*) AS num_studies, num_studies / total AS support,
    support / expected AS lift
FROM sets GROUP BY event_a, event_b, event_c, expected, total
HAVING num_studies >= 3 AND num_studies * 100 >= total
