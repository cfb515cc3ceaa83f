-- uses: rest
SELECT practice_id, iso_year, iso_week, measure, numerator, denominator FROM rest
