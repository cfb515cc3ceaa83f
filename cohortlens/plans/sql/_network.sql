-- uses: own
SELECT iso_year, iso_week, measure, CAST(sum(numerator) AS BIGINT) AS numerator,
       CAST(sum(denominator) AS BIGINT) AS denominator
FROM own GROUP BY iso_year, iso_week, measure
