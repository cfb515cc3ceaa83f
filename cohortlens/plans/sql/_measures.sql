SELECT * FROM (VALUES
       ('AsthmaPrevalence', 'TotalDenominator'),
       ('AsthmaIncidence', 'TotalDenominator'),
       ('AsthmaMale', 'PopulationMale'),
       ('AsthmaFemale', 'PopulationFemale'),
       ('Asthma00to04', 'Population00to04'),
       ('Asthma05to15', 'Population05to15'),
       ('Asthma16to64', 'Population16to64'),
       ('Asthma65Plus', 'Population65Plus'),
       ('AsthmaPneumoVaccine65Plus', 'Asthma65Plus'),
       ('AsthmaExacerbations', 'AsthmaPrevalence'),
       ('EmergencyDeptAttendance', 'AsthmaPrevalence'),
       ('HospitalAdmission', 'AsthmaPrevalence'),
       ('Prednisolone', 'AsthmaPrevalence'),
       ('AsthmaAttack', 'AsthmaPrevalence'),
       ('AsthmaActiveSmoker', 'AsthmaPrevalence'),
       ('AsthmaNonSmoker', 'AsthmaPrevalence'),
       ('AsthmaExSmoker', 'AsthmaPrevalence'),
       ('AsthmaManagementPlanGiven', 'AsthmaPrevalence'),
       ('NoAsthmaManagementPlan', 'AsthmaPrevalence'),
       ('AsthmaReviewInLast12Months', 'AsthmaPrevalence')) AS m(measure, denominator_name)
