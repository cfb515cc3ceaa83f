-- uses: full_weeks, measures
SELECT f.practice_id, f.iso_year, f.iso_week, m.measure
FROM full_weeks f CROSS JOIN measures m WHERE trim(f.practice_id) <> ''
