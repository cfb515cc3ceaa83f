-- uses: std_rest
SELECT practice_id, iso_year, iso_week, measure, numerator, denominator, rate FROM std_rest
