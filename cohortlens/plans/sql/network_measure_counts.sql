-- uses: network
SELECT iso_year, iso_week, measure, numerator, denominator FROM network
