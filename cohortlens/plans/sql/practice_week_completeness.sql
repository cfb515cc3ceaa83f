-- uses: latest, population
SELECT u.practice_id, u.iso_year, u.iso_week,
       CASE WHEN u.iso_week < 1 OR u.iso_week > week(make_date(u.iso_year, 12, 28)) THEN 'no_such_week'
            WHEN u.iso_year * 100 + u.iso_week < 201901 THEN 'before_start'
            WHEN u.iso_year * 100 + u.iso_week > coalesce((SELECT max(year_week) FROM latest), 0) THEN 'after_watermark'
            ELSE 'no_patients' END AS reason,
       count(*) = count(*) FILTER (WHERE u.is_part_week) AS part_week
FROM practice_usage u
WHERE NOT EXISTS (SELECT 1 FROM population p WHERE p.practice_id = u.practice_id
                  AND p.iso_year = u.iso_year AND p.iso_week = u.iso_week)
GROUP BY ALL
