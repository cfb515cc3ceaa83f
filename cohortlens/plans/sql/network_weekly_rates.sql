-- uses: network
SELECT iso_year, iso_week, measure, numerator, denominator,
       CASE WHEN denominator > 0 THEN round(numerator / denominator, 8) END AS rate
FROM network
