-- uses: own
SELECT practice_id, iso_year, iso_week, measure, numerator, denominator FROM own
