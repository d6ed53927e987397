-- uses: event_records, drug_studies
WITH daily AS (
    SELECT drug_name, make_timestamp(epoch_us(reported_at))::DATE AS report_day,
        count(*) AS graded, count(*) FILTER (severity_grade >= 3) AS high
    FROM event_records JOIN drug_studies USING (study_id)
    WHERE export = 'main' AND reported_at IS NOT NULL AND severity_grade IS NOT NULL
    GROUP BY ALL
)
SELECT drug_name, report_day,
    (sum(graded) OVER recent)::BIGINT AS graded_rows, (sum(high) OVER recent)::BIGINT AS high_grade_rows,
    sum(high) OVER recent / sum(graded) OVER recent AS high_grade_share,
    sum(high) OVER earlier / sum(graded) OVER earlier AS prior_share
FROM daily
WINDOW recent AS (PARTITION BY drug_name ORDER BY report_day RANGE INTERVAL 364 DAYS PRECEDING),
    earlier AS (PARTITION BY drug_name ORDER BY report_day
        RANGE BETWEEN INTERVAL 729 DAYS PRECEDING AND INTERVAL 365 DAYS PRECEDING)
