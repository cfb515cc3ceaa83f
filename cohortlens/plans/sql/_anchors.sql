-- uses: cohort, indicators
SELECT c.practice_id, c.patient_id, c.iso_year, c.iso_week, i.indicator_date AS anchor_date, i.category
FROM cohort c JOIN indicators i
  ON i.practice_id = c.practice_id AND i.patient_id = c.patient_id
 AND i.category IN ('AsthmaExacerbation', 'Prednisolone')
 AND i.indicator_date BETWEEN c.week_start - 28 AND c.week_end
