-- uses: anchors, indicators
SELECT practice_id, patient_id, iso_year, iso_week,
       bool_or(category = 'Prednisolone') AS has_prednisolone,
       bool_or(category = 'AsthmaExacerbation') AS has_attack,
       bool_or(adm) AS admission, bool_or(cas) AS casualty
FROM (
  SELECT a.*,
         EXISTS (SELECT 1 FROM indicators h WHERE h.practice_id = a.practice_id AND h.patient_id = a.patient_id
                   AND h.category = 'HospitalAdmission'
                   AND h.indicator_date BETWEEN a.anchor_date - 7 AND a.anchor_date + 7) AS adm,
         EXISTS (SELECT 1 FROM indicators h WHERE h.practice_id = a.practice_id AND h.patient_id = a.patient_id
                   AND h.category = 'SeenInHospitalCasualty'
                   AND h.indicator_date BETWEEN a.anchor_date - 7 AND a.anchor_date + 7) AS cas
  FROM anchors a
) f
GROUP BY practice_id, patient_id, iso_year, iso_week
