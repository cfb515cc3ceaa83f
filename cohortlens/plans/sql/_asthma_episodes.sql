SELECT practice_id, patient_id, start_date, end_date FROM risk_episodes
WHERE lower(rtrim(risk_group)) = 'asthma' AND start_date <= end_date
