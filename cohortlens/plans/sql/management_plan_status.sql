-- uses: plan
SELECT practice_id, patient_id, iso_year, iso_week, plan_date, plan_status FROM plan
