SELECT practice_id, iso_year, iso_week, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT source) AS BIGINT) AS sources, bool_or(is_part_week) AS any_part_week
FROM practice_usage GROUP BY practice_id, iso_year, iso_week HAVING count(*) >= 2
