-- uses: crude
SELECT practice_id, iso_year, iso_week, scope, measure, numerator, denominator, rate FROM crude
