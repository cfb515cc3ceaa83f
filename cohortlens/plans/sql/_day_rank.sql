SELECT practice_id, patient_id, status_date, min(rnk) AS day_rank
FROM (
  SELECT practice_id, patient_id, status_date,
         CASE lower(rtrim(status)) WHEN 'activesmoker' THEN 1 WHEN 'non-smoker' THEN 2
                                   WHEN 'ex-smoker' THEN 3 END AS rnk
  FROM smoking_events
) s WHERE rnk IS NOT NULL AND status_date IS NOT NULL
GROUP BY practice_id, patient_id, status_date
