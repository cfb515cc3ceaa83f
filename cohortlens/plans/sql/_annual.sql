-- uses: flags, indicators
SELECT c.practice_id, c.patient_id, c.iso_year,
       arg_max(c.sex, c.iso_week) AS sex, arg_max(c.age, c.iso_week) AS age,
       count(DISTINCT c.iso_week) AS cohort_weeks,
       count(i.category) FILTER (WHERE i.category = 'UpperRespiratoryInfection-WRpt') AS upper_infections,
       count(i.category) FILTER (WHERE i.category = 'Influenza-likeIllness-WRpt') AS flu_like_illnesses,
       count(i.category) FILTER (WHERE i.category = 'LowerRespiratoryTractInfection-WRpt') AS lower_infections,
       count(i.category) FILTER (WHERE i.category = 'AsthmaExacerbation') AS exacerbations,
       count(i.category) FILTER (WHERE i.category = 'AsthmaReview') AS reviews,
       count(i.category) FILTER (WHERE i.category = 'AsthmaManagementPlan') AS plans_given,
       count(i.category) FILTER (WHERE i.category = 'AsthmaManagementNoPlan') AS plans_declined,
       count(i.category) FILTER (WHERE i.category = 'HospitalAdmission') AS admissions,
       count(i.category) FILTER (WHERE i.category = 'SeenInHospitalCasualty') AS casualty_visits,
       count(i.category) FILTER (WHERE i.category IN ('Antimuscarinics', 'Beta2AdrenoceptorAgonistsSelective')) AS relievers,
       count(i.category) FILTER (WHERE i.category = 'CorticosteroidsInhaled') AS preventers,
       count(i.category) FILTER (WHERE i.category = 'Prednisolone') AS prednisolone
FROM flags c
LEFT JOIN indicators i ON i.practice_id = c.practice_id AND i.patient_id = c.patient_id
                      AND i.indicator_date BETWEEN c.week_start AND c.week_end
WHERE c.prevalent
GROUP BY c.practice_id, c.patient_id, c.iso_year
