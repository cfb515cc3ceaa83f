-- uses: valid_events
SELECT source, practice_id, patient_id, event_date, age, concept_id, extract_date FROM valid_events
