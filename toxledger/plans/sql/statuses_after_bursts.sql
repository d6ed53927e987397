-- uses: reporting_bursts, study_status_history
WITH watched AS (
    SELECT *, epoch_us(burst_end) + 90 * 86400000000 AS watched_until FROM reporting_bursts
)
SELECT b.study_id, burst_start, burst_end, serious_rows, period_no, current_status,
    valid_from > burst_start AS is_new,
    (least(coalesce(epoch_us(valid_to), watched_until), watched_until)
        - epoch_us(greatest(valid_from, burst_start))) / 86400e6 AS overlap_days
FROM watched b JOIN study_status_history p ON p.study_id = b.study_id
    AND epoch_us(valid_from) < watched_until AND burst_start < coalesce(valid_to, 'infinity')
