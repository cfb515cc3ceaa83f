-- uses: limits
SELECT iso_year, iso_week, week_start, CAST(week_start + 6 AS DATE) AS week_end,
       strftime(week_start, '%Y-%m-%d') || ' - ' || strftime(CAST(week_start + 6 AS DATE), '%Y-%m-%d') AS date_range,
       practice_id, scope, k.practice_key, measure, numerator, denominator, round(rate, 8) AS rate, lci, uci
FROM (SELECT *, make_date(iso_year, 1, 4) - CAST(isodow(make_date(iso_year, 1, 4)) - 1 AS INTEGER)
                 + CAST(7 * (iso_week - 1) AS INTEGER) AS week_start FROM limits) l
JOIN practices k USING (practice_id)
WHERE k.practice_key IS NOT NULL
