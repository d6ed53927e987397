-- uses: study_records
WITH versions AS (
    SELECT * FROM study_records WHERE export = 'main' AND study_id IS NOT NULL AND posted_at IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY study_id, posted_at)
), changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY study_id ORDER BY posted_at)
    QUALIFY row_number() OVER history = 1
        OR lag(current_status) OVER history IS DISTINCT FROM current_status
)
SELECT study_id, (row_number() OVER history)::INTEGER AS period_no, current_status,
    posted_at AS valid_from, lead(posted_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY study_id ORDER BY posted_at)
