-- uses: indicators
SELECT practice_id,
       count(DISTINCT patient_id) FILTER (WHERE gone) AS patients_removed, count(*) FILTER (WHERE gone) AS rows_removed,
       count(DISTINCT patient_id) FILTER (WHERE NOT gone) AS patients_left, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM (SELECT i.*, EXISTS (SELECT 1 FROM registrations r WHERE r.practice_id = i.practice_id
                            AND r.patient_id = i.patient_id AND r.opted_out) AS gone FROM indicators i)
GROUP BY practice_id
