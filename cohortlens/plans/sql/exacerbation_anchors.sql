-- uses: anchors
SELECT practice_id, patient_id, iso_year, iso_week, anchor_date, category FROM anchors
