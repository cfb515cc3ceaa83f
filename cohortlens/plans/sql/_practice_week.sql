-- uses: counts, weeks, network_sd, rest_sd
SELECT w.iso_year, w.iso_week, w.year_week, w.week_start, w.week_end, c.practice_id,
       c.TotalDenominator, c.AsthmaPrevalence, c.AsthmaIncidence, c.AsthmaMale, c.AsthmaFemale, c.Asthma00to04, c.Asthma05to15, c.Asthma16to64, c.Asthma65Plus, c.AsthmaExacerbations, c.EmergencyDeptAttendance, c.HospitalAdmission, c.Prednisolone, c.AsthmaAttack, c.NoExacerbations, c.EmergencyDeptAttendanceMale, c.EmergencyDeptAttendanceFeMale, c.HospitalAdmissionMale, c.HospitalAdmissionFeMale, c.PrednisoloneMale, c.PrednisoloneFeMale, c.AsthmaAttackMale, c.AsthmaAttackFeMale, c.AsthmaManagementPlanGiven, c.NoAsthmaManagementPlan, c.AsthmaReviewInLast12Months, c.AsthmaActiveSmoker, c.AsthmaNonSmoker, c.AsthmaExSmoker, c.AsthmaUnknownSmokerStatus, c.PopulationMale, c.PopulationFemale, c.Population00to04, c.Population05to15, c.Population16to64, c.Population65Plus, c.PopulationActiveSmoker, c.PopulationNonSmoker, c.PopulationExSmoker, c.AsthmaPneumoVaccine65Plus, c.InhaledRelievers, c.Preventers,
       n.sd_network, r.sd_rest
FROM counts c JOIN weeks w USING (iso_year, iso_week)
LEFT JOIN network_sd n USING (iso_year, iso_week)
LEFT JOIN rest_sd r USING (practice_id, iso_year, iso_week)
