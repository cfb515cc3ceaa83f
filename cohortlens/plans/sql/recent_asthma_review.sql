-- uses: review
SELECT practice_id, patient_id, iso_year, iso_week, reviewed FROM review
