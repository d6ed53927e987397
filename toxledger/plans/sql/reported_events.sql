-- Each pair of a study and an event name once.
-- uses: clean_event_rows
SELECT DISTINCT study_id, ae_name_clean
FROM clean_event_rows WHERE study_id IS NOT NULL AND ae_name_clean IS NOT NULL
