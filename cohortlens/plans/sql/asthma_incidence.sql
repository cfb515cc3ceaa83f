-- uses: flags
SELECT practice_id, patient_id, iso_year, iso_week, incident FROM flags
