-- uses: indicators
SELECT practice_id, patient_id, indicator_date, age, category, kind, source, source_type,
       CAST(load_week AS INTEGER) AS load_week FROM indicators
