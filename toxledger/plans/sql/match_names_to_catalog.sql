-- uses: drug_rows, clean_names
WITH catalog AS (
    SELECT DISTINCT drug AS name FROM drug_moa JOIN clean_names ON raw = drug_name WHERE drug <> ''
), names AS (
    SELECT drug_name_clean AS name, count(*) AS drug_rows FROM drug_rows
    WHERE name <> '' AND name NOT IN (SELECT name FROM catalog) GROUP BY name
), alphabet AS (
    -- DuckDB counts edits in bytes, so every character beyond ASCII is swapped for a spare one.
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide
    FROM (
        SELECT unnest(regexp_extract_all(name, '[^ -~]')) AS letter
        FROM (SELECT name FROM catalog UNION ALL SELECT name FROM names)
    )
), narrowed AS (
    SELECT name, drug_rows, length(name) AS size, translate(
        name, (SELECT wide FROM alphabet), (SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 32) r(i))
    ) AS ascii
    FROM (SELECT name, NULL AS drug_rows FROM catalog UNION ALL SELECT * FROM names)
)
SELECT n.name AS drug_name, c.name AS catalog_name,
    levenshtein(n.ascii, c.ascii)::INTEGER AS distance, n.drug_rows
FROM (SELECT *, unnest(range(size - 2, size + 3)) AS wanted FROM narrowed WHERE drug_rows > 0) n
JOIN narrowed c ON c.drug_rows IS NULL AND c.size = n.wanted
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY n.name ORDER BY distance, c.name) = 1
