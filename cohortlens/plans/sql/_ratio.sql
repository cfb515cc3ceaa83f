-- uses: cohort, indicators
SELECT c.practice_id, c.patient_id, c.iso_year, c.iso_week,
       count(*) FILTER (WHERE i.category IN ('Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective')) AS relievers,
       count(*) FILTER (WHERE i.category = 'CorticosteroidsInhaled') AS preventers,
       round(CAST(count(*) FILTER (WHERE i.category IN ('Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective')) AS DOUBLE)
             / count(*) FILTER (WHERE i.category = 'CorticosteroidsInhaled'), 8) AS ratio
FROM cohort c JOIN indicators i
  ON i.practice_id = c.practice_id AND i.patient_id = c.patient_id
 AND i.indicator_date BETWEEN c.week_start AND c.week_end
 AND i.category IN ('Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective', 'CorticosteroidsInhaled')
GROUP BY c.practice_id, c.patient_id, c.iso_year, c.iso_week
HAVING relievers > 0 AND preventers > 0
