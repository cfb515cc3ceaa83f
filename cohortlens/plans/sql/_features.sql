-- uses: flags, smoking, severity, ratio, plan, review
SELECT f.practice_id, f.patient_id, f.iso_year, f.iso_week, f.sex, f.age,
       CASE WHEN f.age <= 4 THEN '00to04' WHEN f.age <= 15 THEN '05to15'
            WHEN f.age <= 64 THEN '16to64' ELSE '65Plus' END AS age_band,
       f.prevalent, f.incident, s.label,
       CAST(r.relievers AS BIGINT) AS relievers, CAST(r.preventers AS BIGINT) AS preventers, r.ratio,
       m.smoking_status, p.plan_status, v.reviewed,
       EXISTS (SELECT 1 FROM vaccinations x WHERE x.practice_id = f.practice_id AND x.patient_id = f.patient_id
                 AND x.vaccination_date <= f.week_end) AS vaccinated
FROM flags f
JOIN smoking m USING (practice_id, patient_id, iso_year, iso_week)
LEFT JOIN severity s USING (practice_id, patient_id, iso_year, iso_week)
LEFT JOIN ratio r USING (practice_id, patient_id, iso_year, iso_week)
LEFT JOIN plan p USING (practice_id, patient_id, iso_year, iso_week)
LEFT JOIN review v USING (practice_id, patient_id, iso_year, iso_week)
