-- uses: weeks
SELECT practice_id, patient_id, iso_year, iso_week, week_start, week_end, lookback_start,
       birth_date, sex,
       CAST(year(week_end) - year(birth_date)
            - CASE WHEN month(week_end) < month(birth_date)
                     OR (month(week_end) = month(birth_date) AND day(week_end) < day(birth_date))
                   THEN 1 ELSE 0 END AS INTEGER) AS age
FROM (
  SELECT r.practice_id, r.patient_id, w.*, r.birth_date, r.sex,
         row_number() OVER (PARTITION BY r.practice_id, r.patient_id, w.year_week
                            ORDER BY r.birth_date, r.sex) AS rn
  FROM registrations r JOIN weeks w
    ON r.start_date <= w.lookback_start AND (r.end_date IS NULL OR r.end_date >= w.week_end)
  WHERE NOT EXISTS (SELECT 1 FROM registrations o
                    WHERE o.practice_id = r.practice_id AND o.patient_id = r.patient_id AND o.opted_out)
) c
WHERE rn = 1 AND birth_date IS NOT NULL
  AND year(week_end) - year(birth_date)
      - CASE WHEN month(week_end) < month(birth_date)
               OR (month(week_end) = month(birth_date) AND day(week_end) < day(birth_date))
             THEN 1 ELSE 0 END >= 0
