-- uses: cohort, links
SELECT c.practice_id, c.patient_id, c.iso_year, c.iso_week,
       CASE WHEN l.casualty THEN 'EmergencyDeptAttendance'
            WHEN l.admission THEN 'HospitalAdmission'
            WHEN l.has_prednisolone THEN 'Prednisolone'
            WHEN l.has_attack THEN 'AsthmaAttack'
            ELSE 'None' END AS label
FROM cohort c LEFT JOIN links l USING (practice_id, patient_id, iso_year, iso_week)
