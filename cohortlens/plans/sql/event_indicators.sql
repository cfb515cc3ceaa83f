-- uses: feed_rows
SELECT source, practice_id, patient_id, indicator_date, category, age FROM feed_rows WHERE feed = 'event_indicators'
