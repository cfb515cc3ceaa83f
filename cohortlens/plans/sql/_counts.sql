-- uses: features
SELECT practice_id, iso_year, iso_week,
       CAST(count(*) AS BIGINT) AS TotalDenominator,
       CAST(count(*) FILTER (WHERE prevalent) AS BIGINT) AS AsthmaPrevalence,
       CAST(count(*) FILTER (WHERE prevalent AND incident) AS BIGINT) AS AsthmaIncidence,
       CAST(count(*) FILTER (WHERE prevalent AND sex = 'M') AS BIGINT) AS AsthmaMale,
       CAST(count(*) FILTER (WHERE prevalent AND sex = 'F') AS BIGINT) AS AsthmaFemale,
       CAST(count(*) FILTER (WHERE prevalent AND age_band = '00to04') AS BIGINT) AS Asthma00to04,
       CAST(count(*) FILTER (WHERE prevalent AND age_band = '05to15') AS BIGINT) AS Asthma05to15,
       CAST(count(*) FILTER (WHERE prevalent AND age_band = '16to64') AS BIGINT) AS Asthma16to64,
       CAST(count(*) FILTER (WHERE prevalent AND age_band = '65Plus') AS BIGINT) AS Asthma65Plus,
       CAST(count(*) FILTER (WHERE prevalent AND label <> 'None') AS BIGINT) AS AsthmaExacerbations,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'EmergencyDeptAttendance') AS BIGINT) AS EmergencyDeptAttendance,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'HospitalAdmission') AS BIGINT) AS HospitalAdmission,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'Prednisolone') AS BIGINT) AS Prednisolone,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'AsthmaAttack') AS BIGINT) AS AsthmaAttack,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'None') AS BIGINT) AS NoExacerbations,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'EmergencyDeptAttendance' AND sex = 'M') AS BIGINT) AS EmergencyDeptAttendanceMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'EmergencyDeptAttendance' AND sex = 'F') AS BIGINT) AS EmergencyDeptAttendanceFeMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'HospitalAdmission' AND sex = 'M') AS BIGINT) AS HospitalAdmissionMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'HospitalAdmission' AND sex = 'F') AS BIGINT) AS HospitalAdmissionFeMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'Prednisolone' AND sex = 'M') AS BIGINT) AS PrednisoloneMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'Prednisolone' AND sex = 'F') AS BIGINT) AS PrednisoloneFeMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'AsthmaAttack' AND sex = 'M') AS BIGINT) AS AsthmaAttackMale,
       CAST(count(*) FILTER (WHERE prevalent AND label = 'AsthmaAttack' AND sex = 'F') AS BIGINT) AS AsthmaAttackFeMale,
       CAST(count(*) FILTER (WHERE prevalent AND plan_status = 'Given') AS BIGINT) AS AsthmaManagementPlanGiven,
       CAST(count(*) FILTER (WHERE prevalent AND plan_status = 'Declined') AS BIGINT) AS NoAsthmaManagementPlan,
       CAST(count(*) FILTER (WHERE prevalent AND reviewed) AS BIGINT) AS AsthmaReviewInLast12Months,
       CAST(count(*) FILTER (WHERE prevalent AND smoking_status = 'ActiveSmoker') AS BIGINT) AS AsthmaActiveSmoker,
       CAST(count(*) FILTER (WHERE prevalent AND smoking_status = 'Non-smoker') AS BIGINT) AS AsthmaNonSmoker,
       CAST(count(*) FILTER (WHERE prevalent AND smoking_status = 'Ex-Smoker') AS BIGINT) AS AsthmaExSmoker,
       CAST(count(*) FILTER (WHERE prevalent AND smoking_status = 'Unknown') AS BIGINT) AS AsthmaUnknownSmokerStatus,
       CAST(count(*) FILTER (WHERE sex = 'M') AS BIGINT) AS PopulationMale,
       CAST(count(*) FILTER (WHERE sex = 'F') AS BIGINT) AS PopulationFemale,
       CAST(count(*) FILTER (WHERE age_band = '00to04') AS BIGINT) AS Population00to04,
       CAST(count(*) FILTER (WHERE age_band = '05to15') AS BIGINT) AS Population05to15,
       CAST(count(*) FILTER (WHERE age_band = '16to64') AS BIGINT) AS Population16to64,
       CAST(count(*) FILTER (WHERE age_band = '65Plus') AS BIGINT) AS Population65Plus,
       CAST(count(*) FILTER (WHERE smoking_status = 'ActiveSmoker') AS BIGINT) AS PopulationActiveSmoker,
       CAST(count(*) FILTER (WHERE smoking_status = 'Non-smoker') AS BIGINT) AS PopulationNonSmoker,
       CAST(count(*) FILTER (WHERE smoking_status = 'Ex-Smoker') AS BIGINT) AS PopulationExSmoker,
       CAST(count(*) FILTER (WHERE prevalent AND vaccinated AND age_band = '65Plus') AS BIGINT) AS AsthmaPneumoVaccine65Plus,
       CAST(coalesce(sum(relievers) FILTER (WHERE prevalent), 0) AS BIGINT) AS InhaledRelievers,
       CAST(coalesce(sum(preventers) FILTER (WHERE prevalent), 0) AS BIGINT) AS Preventers
FROM features GROUP BY practice_id, iso_year, iso_week
