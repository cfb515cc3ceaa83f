-- uses: cohort, indicators
SELECT c.practice_id, c.patient_id, c.iso_year, c.iso_week, max(i.indicator_date) AS plan_date,
       CASE WHEN bool_or(i.category = 'AsthmaManagementPlan'
                         AND i.indicator_date = (SELECT max(j.indicator_date) FROM indicators j
                                                 WHERE j.practice_id = c.practice_id AND j.patient_id = c.patient_id
                                                   AND j.category IN ('AsthmaManagementPlan', 'AsthmaManagementNoPlan')
                                                   AND j.indicator_date <= c.week_end))
            THEN 'Given' ELSE 'Declined' END AS plan_status
FROM cohort c JOIN indicators i
  ON i.practice_id = c.practice_id AND i.patient_id = c.patient_id
 AND i.category IN ('AsthmaManagementPlan', 'AsthmaManagementNoPlan') AND i.indicator_date <= c.week_end
GROUP BY c.practice_id, c.patient_id, c.iso_year, c.iso_week
