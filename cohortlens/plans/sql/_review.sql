-- uses: cohort, indicators
SELECT c.practice_id, c.patient_id, c.iso_year, c.iso_week,
       EXISTS (SELECT 1 FROM indicators i
               WHERE i.practice_id = c.practice_id AND i.patient_id = c.patient_id
                 AND i.category = 'AsthmaReview'
                 AND i.indicator_date BETWEEN CAST(c.week_end - INTERVAL 12 MONTH AS DATE) AND c.week_end) AS reviewed
FROM cohort c
