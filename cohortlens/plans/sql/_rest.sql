-- uses: own, network
SELECT o.practice_id, o.iso_year, o.iso_week, o.measure,
       CAST(n.numerator - coalesce(o.numerator, 0) AS BIGINT) AS numerator,
       CAST(n.denominator - coalesce(o.denominator, 0) AS BIGINT) AS denominator
FROM own o JOIN network n USING (iso_year, iso_week, measure)
