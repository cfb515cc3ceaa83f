-- uses: smoking
SELECT practice_id, patient_id, iso_year, iso_week, smoking_status FROM smoking
