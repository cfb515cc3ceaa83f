-- uses: limits
SELECT practice_id, iso_year, iso_week, scope, measure, numerator, denominator, rate, lci, uci FROM limits
