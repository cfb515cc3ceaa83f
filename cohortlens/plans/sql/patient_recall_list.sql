-- uses: latest, features, plan, indicators, weeks
WITH now AS (
  SELECT f.*, w.week_start, w.week_end FROM features f JOIN weeks w USING (iso_year, iso_week)
  WHERE f.prevalent AND w.year_week = (SELECT year_week FROM latest)),
inhalers AS (
  SELECT n.practice_id, n.patient_id,
         bool_or(i.category = 'CorticosteroidsInhaled' AND i.indicator_date >= n.week_start - 84) AS preventer,
         bool_or(i.category IN ('Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective')
                 AND i.indicator_date >= n.week_start - 84) AS reliever,
         max(i.indicator_date) FILTER (WHERE i.category = 'CorticosteroidsInhaled') AS last_preventer,
         max(i.indicator_date) FILTER (WHERE i.category = 'AsthmaReview') AS last_review
  FROM now n JOIN indicators i ON i.practice_id = n.practice_id AND i.patient_id = n.patient_id
                              AND i.indicator_date <= n.week_end
  GROUP BY n.practice_id, n.patient_id)
SELECT practice_id, patient_id, 'Review' AS gap, last_review AS last_date
FROM now LEFT JOIN inhalers USING (practice_id, patient_id) WHERE NOT reviewed
UNION ALL
SELECT practice_id, patient_id, 'ManagementPlan', NULL FROM now WHERE plan_status IS NULL
UNION ALL
SELECT practice_id, patient_id, 'PneumococcalVaccine', NULL FROM now WHERE age >= 65 AND NOT vaccinated
UNION ALL
SELECT practice_id, patient_id, 'Preventer', last_preventer FROM inhalers WHERE reliever AND NOT preventer
