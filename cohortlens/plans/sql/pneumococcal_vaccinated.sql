-- uses: population
SELECT practice_id, patient_id, iso_year, iso_week, EXISTS (SELECT 1 FROM vaccinations x WHERE x.practice_id = p.practice_id
                      AND x.patient_id = p.patient_id AND x.vaccination_date <= p.week_end) AS vaccinated
FROM population p
