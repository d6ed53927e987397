-- uses: drug_studies
WITH RECURSIVE links AS (
    SELECT a.drug_name AS sender, b.drug_name AS receiver,
        count(*) / sum(count(*)) OVER (PARTITION BY a.drug_name) AS share
    FROM drug_studies a JOIN drug_studies b USING (study_id)
    WHERE a.drug_name <> b.drug_name GROUP BY sender, receiver
), nodes AS (
    SELECT sender AS drug_name, count(*) AS partners, count(*) OVER () AS n FROM links GROUP BY sender
), scores(iteration, drug_name, score, n) AS (
    SELECT 0, drug_name, 1 / n, n FROM nodes
    UNION ALL
    SELECT iteration + 1, receiver, 0.15 / n + 0.85 * sum(score * share), n
    FROM scores JOIN links ON sender = drug_name WHERE iteration < 20 GROUP BY iteration, receiver, n
)
SELECT drug_name, partners, score FROM scores JOIN nodes USING (drug_name) WHERE iteration = 20
