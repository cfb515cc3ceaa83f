-- uses: own, rest
SELECT practice_id, iso_year, iso_week, scope, measure, numerator, denominator,
       CASE WHEN denominator > 0 THEN round(numerator / denominator, 8) END AS rate
FROM (SELECT *, 'Practice' AS scope FROM own UNION ALL SELECT *, 'Rest' AS scope FROM rest)
