-- uses: event_records
SELECT * EXCLUDE (export, reported_at) FROM event_records WHERE export = 'main'
