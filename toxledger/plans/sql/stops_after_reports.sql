-- uses: event_records
WITH reports AS (
    SELECT DISTINCT study_id, make_timestamp(epoch_us(reported_at))::DATE AS report_day
    FROM event_records WHERE is_serious AND study_id IS NOT NULL AND reported_at IS NOT NULL
), stops AS (
    SELECT DISTINCT study_id, make_timestamp(epoch_us(posted_at))::DATE AS stop_day
    FROM studies WHERE status IN ('TERMINATED', 'SUSPENDED', 'WITHDRAWN') AND study_id IS NOT NULL
)
SELECT r.study_id, report_day, stop_day
FROM reports r LEFT JOIN stops s ON s.study_id = r.study_id AND stop_day - report_day BETWEEN 0 AND 90
WHERE stop_day IS NOT NULL OR (
    report_day + 90 < (SELECT max(report_day) - 30 FROM reports WHERE year(report_day) BETWEEN 1971 AND 2199)
    AND report_day + 90 < (SELECT max(stop_day) - 30 FROM stops WHERE year(stop_day) BETWEEN 1971 AND 2199)
)
