-- uses: own
SELECT practice_id, iso_year, iso_week, 'StandardisedAsthmaRate' AS measure,
       CAST(sum(numerator) AS BIGINT) AS numerator, CAST(sum(denominator) AS BIGINT) AS denominator,
       round(sum(CASE WHEN denominator > 0 THEN numerator / denominator * w.weight END), 4) AS rate
FROM own JOIN (VALUES ('Asthma00to04', 0.05), ('Asthma05to15', 0.15), ('Asthma16to64', 0.60),
                        ('Asthma65Plus', 0.20)) AS w(measure, weight) USING (measure)
GROUP BY practice_id, iso_year, iso_week
