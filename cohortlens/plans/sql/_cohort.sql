-- uses: flags
SELECT practice_id, patient_id, iso_year, iso_week, week_start, week_end, lookback_start
FROM flags WHERE prevalent
