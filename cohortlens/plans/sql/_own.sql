-- uses: scaffold, numerators, denominators
SELECT s.practice_id, s.iso_year, s.iso_week, s.measure, n.numerator, d.value AS denominator
FROM scaffold s
LEFT JOIN numerators n USING (practice_id, iso_year, iso_week, measure)
LEFT JOIN denominators d ON d.practice_id = s.practice_id AND d.iso_year = s.iso_year
 AND d.iso_week = s.iso_week AND d.name = n.denominator_name
