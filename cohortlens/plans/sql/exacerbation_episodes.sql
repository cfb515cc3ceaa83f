-- uses: anchors, indicators
WITH days AS (SELECT DISTINCT practice_id, patient_id, anchor_date, category FROM anchors),
starts AS (
  SELECT DISTINCT practice_id, patient_id, anchor_date AS start_date FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.practice_id = d.practice_id AND e.patient_id = d.patient_id
                      AND e.anchor_date < d.anchor_date AND e.anchor_date >= d.anchor_date - 28)),
members AS (
  SELECT d.*, (SELECT max(s.start_date) FROM starts s WHERE s.practice_id = d.practice_id
                 AND s.patient_id = d.patient_id AND s.start_date <= d.anchor_date) AS start_date,
         EXISTS (SELECT 1 FROM indicators i WHERE i.practice_id = d.practice_id AND i.patient_id = d.patient_id
                   AND i.category = 'SeenInHospitalCasualty' AND abs(i.indicator_date - d.anchor_date) <= 7) AS casualty,
         EXISTS (SELECT 1 FROM indicators i WHERE i.practice_id = d.practice_id AND i.patient_id = d.patient_id
                   AND i.category = 'HospitalAdmission' AND abs(i.indicator_date - d.anchor_date) <= 7) AS admission
  FROM days d),
episodes AS (
  SELECT practice_id, patient_id, start_date, max(anchor_date) AS end_date, count(DISTINCT anchor_date) AS anchor_days,
         CASE WHEN bool_or(casualty) THEN 'EmergencyDeptAttendance' WHEN bool_or(admission) THEN 'HospitalAdmission'
              WHEN bool_or(category = 'Prednisolone') THEN 'Prednisolone' ELSE 'AsthmaAttack' END AS severity
  FROM members GROUP BY practice_id, patient_id, start_date)
SELECT e.*, CAST(start_date - (SELECT max(p.end_date) FROM episodes p WHERE p.practice_id = e.practice_id
                                 AND p.patient_id = e.patient_id AND p.start_date < e.start_date) AS INTEGER)
            AS days_since_previous
FROM episodes e
