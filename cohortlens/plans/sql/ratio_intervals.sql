-- uses: ratio_limits
SELECT practice_id, iso_year, iso_week, scope, relievers, preventers, sd, ratio, lci, uci FROM ratio_limits
