-- uses: population
SELECT practice_id, patient_id, iso_year, iso_week, birth_date, sex, age FROM population
