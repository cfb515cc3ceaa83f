SELECT max(u.iso_year * 100 + u.iso_week) AS year_week
FROM practice_usage u
WHERE NOT u.is_part_week
  AND u.iso_week BETWEEN 1 AND week(make_date(u.iso_year, 12, 28))
  AND EXISTS (
    SELECT 1 FROM extract_runs r
    WHERE r.run_kind = 'usage'
      AND r.finished_at > CAST(make_date(u.iso_year, 1, 4)
                               - CAST(isodow(make_date(u.iso_year, 1, 4)) - 1 AS INTEGER)
                               + CAST(7 * (u.iso_week - 1) + 6 AS INTEGER) AS TIMESTAMP))
