-- uses: population, day_rank
SELECT a.practice_id, a.patient_id, a.iso_year, a.iso_week,
       CASE WHEN a.day_rank IS NULL THEN 'Unknown'
            WHEN a.day_rank = 1 THEN 'ActiveSmoker'
            WHEN a.day_rank = 3 THEN 'Ex-Smoker'
            WHEN EXISTS (SELECT 1 FROM day_rank x
                         WHERE x.practice_id = a.practice_id AND x.patient_id = a.patient_id
                           AND x.status_date < a.status_date AND x.day_rank IN (1, 3)) THEN 'Ex-Smoker'
            ELSE 'Non-smoker' END AS smoking_status
FROM (
  SELECT p.practice_id, p.patient_id, p.iso_year, p.iso_week, d.status_date, d.day_rank
  FROM population p ASOF LEFT JOIN day_rank d
    ON d.practice_id = p.practice_id AND d.patient_id = p.patient_id AND p.lookback_start >= d.status_date
) a
