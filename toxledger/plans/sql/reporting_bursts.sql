-- uses: event_records
WITH reports AS (
    SELECT study_id, reported_at, count(*) AS lines, count(*) FILTER (is_serious) AS serious,
        epoch_us(reported_at) - lag(epoch_us(reported_at)) OVER (PARTITION BY study_id ORDER BY reported_at) AS pause
    FROM event_records WHERE study_id IS NOT NULL AND reported_at IS NOT NULL
    GROUP BY study_id, reported_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > 168 * 3600e6) OVER (PARTITION BY study_id ORDER BY reported_at) AS burst_no
    FROM reports
)
SELECT study_id, min(reported_at) AS burst_start, max(reported_at) AS burst_end, count(*) AS num_reports,
    sum(lines)::BIGINT AS event_rows, sum(serious)::BIGINT AS serious_rows
FROM numbered GROUP BY study_id, burst_no
