-- uses: numerators
SELECT practice_id, iso_year, iso_week, measure, numerator, denominator_name FROM numerators
