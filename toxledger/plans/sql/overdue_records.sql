-- uses: study_records
WITH postings AS (
    SELECT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_on
    FROM study_records WHERE export = 'main' AND study_id IS NOT NULL AND posted_at IS NOT NULL
), followed AS (
    SELECT *, posted_on + 365 AS due_day,
        lead(posted_on) OVER (PARTITION BY study_id ORDER BY posted_at, row_no) AS renewed_on,
        max(posted_on) FILTER (year(posted_on) BETWEEN 1971 AND 2199) OVER () AS newest
    FROM postings
)
SELECT study_id, posted_at, row_no, current_status, due_day FROM followed
WHERE current_status IN ('Not yet recruiting', 'Recruiting', 'Enrolling by invitation', 'Active, not recruiting')
    AND coalesce(renewed_on > due_day, true) AND due_day < newest - 30
