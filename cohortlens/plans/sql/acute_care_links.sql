-- uses: links
SELECT practice_id, patient_id, iso_year, iso_week, has_prednisolone, has_attack, admission, casualty FROM links
