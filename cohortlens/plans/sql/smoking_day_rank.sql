-- uses: day_rank
SELECT practice_id, patient_id, status_date, CAST(day_rank AS INTEGER) AS day_rank FROM day_rank
