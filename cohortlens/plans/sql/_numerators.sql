-- uses: reportable, measures
SELECT u.practice_id, u.iso_year, u.iso_week, u.measure, CAST(u.numerator AS BIGINT) AS numerator, m.denominator_name
FROM (SELECT * FROM (SELECT practice_id, iso_year, iso_week, AsthmaPrevalence, AsthmaIncidence, AsthmaMale, AsthmaFemale, Asthma00to04, Asthma05to15, Asthma16to64, Asthma65Plus, AsthmaPneumoVaccine65Plus, AsthmaExacerbations, EmergencyDeptAttendance, HospitalAdmission, Prednisolone, AsthmaAttack, AsthmaActiveSmoker, AsthmaNonSmoker, AsthmaExSmoker, AsthmaManagementPlanGiven, NoAsthmaManagementPlan, AsthmaReviewInLast12Months FROM reportable) UNPIVOT INCLUDE NULLS (numerator FOR measure IN (AsthmaPrevalence, AsthmaIncidence, AsthmaMale, AsthmaFemale, Asthma00to04, Asthma05to15, Asthma16to64, Asthma65Plus, AsthmaPneumoVaccine65Plus, AsthmaExacerbations, EmergencyDeptAttendance, HospitalAdmission, Prednisolone, AsthmaAttack, AsthmaActiveSmoker, AsthmaNonSmoker, AsthmaExSmoker, AsthmaManagementPlanGiven, NoAsthmaManagementPlan, AsthmaReviewInLast12Months))) u
JOIN measures m USING (measure)
