-- uses: clean_drug_identity
WITH RECURSIVE named AS (
    SELECT *, drug_name_clean AS name FROM clean_drug_identity WHERE drug_name_clean <> ''
), identifiers AS (
    SELECT DISTINCT name, kind, id
    FROM named UNPIVOT (id FOR kind IN (drugbank_id_clean, rx_normalized_name)) WHERE id <> ''
), links AS (
    SELECT DISTINCT x.name AS a, y.name AS b FROM identifiers x JOIN identifiers y USING (kind, id)
), labels(name, label) USING KEY (name) AS (
    SELECT DISTINCT name, name FROM named
    UNION ALL
    SELECT b, min(sender.label)
    FROM labels sender JOIN links ON a = sender.name JOIN recurring.labels own ON own.name = b
    WHERE sender.label < own.label GROUP BY b
), synonyms AS (
    SELECT label, first(name ORDER BY copies DESC, name) AS group_name,
        count(DISTINCT name) AS group_size, count(DISTINCT study_id) AS group_trials
    FROM (SELECT *, count(*) OVER (PARTITION BY name) AS copies FROM named) JOIN labels USING (name)
    GROUP BY label
)
SELECT name AS drug_name, group_name, group_size, group_trials FROM labels JOIN synonyms USING (label)
