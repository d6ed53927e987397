-- uses: event_records, drug_studies
WITH postings AS (
    SELECT study_id, min(posted_at) AS since, max(posted_at) AS last_posted
    FROM studies WHERE posted_at IS NOT NULL GROUP BY ALL
), watched AS (
    SELECT study_id, since, greatest(last_posted, coalesce(max(reported_at), since)) AS heard_at,
        min(reported_at) FILTER (is_serious AND reported_at >= since) AS event_at
    FROM postings LEFT JOIN (FROM event_records WHERE export = 'main') USING (study_id)
    GROUP BY study_id, since, last_posted
), trials AS (
    SELECT drug_name, event_at IS NOT NULL AS had_event,
        (epoch_us(coalesce(event_at, heard_at)) - epoch_us(since)) // 86400000000 AS days
    FROM watched JOIN drug_studies USING (study_id)
), steps AS (
    SELECT step.drug_name, step.days, count(*) AS n,
        count(*) FILTER (had_event AND trials.days = step.days) AS d
    FROM (SELECT DISTINCT drug_name, days FROM trials WHERE had_event) step
    JOIN trials ON trials.drug_name = step.drug_name AND trials.days >= step.days
    GROUP BY ALL
)
SELECT drug_name, days, n AS trials_at_risk, d AS trials_with_event,
    product(1 - d / n) OVER so_far AS event_free_share,
    CASE WHEN d < n THEN event_free_share * sqrt(sum(d / n / (n - d)) OVER so_far) END AS std_error
FROM steps
WINDOW so_far AS (PARTITION BY drug_name ORDER BY days)
