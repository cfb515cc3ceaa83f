-- uses: population, asthma_episodes
SELECT p.*,
       fs.first_start IS NOT NULL AS prevalent,
       coalesce(fs.first_start BETWEEN p.lookback_start AND p.week_end, false) AS incident
FROM population p
LEFT JOIN (
  SELECT p2.practice_id, p2.patient_id, p2.year_week_key, min(e.start_date) AS first_start
  FROM (SELECT practice_id, patient_id, iso_year * 100 + iso_week AS year_week_key, week_start, week_end
        FROM population) p2
  JOIN asthma_episodes e ON e.practice_id = p2.practice_id AND e.patient_id = p2.patient_id
   AND e.start_date <= p2.week_end AND e.end_date >= p2.week_start
  GROUP BY ALL
) fs ON fs.practice_id = p.practice_id AND fs.patient_id = p.patient_id
    AND fs.year_week_key = p.iso_year * 100 + p.iso_week
