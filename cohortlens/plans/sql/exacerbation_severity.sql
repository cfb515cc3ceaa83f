-- uses: severity
SELECT practice_id, patient_id, iso_year, iso_week, label FROM severity
