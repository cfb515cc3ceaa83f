-- uses: crude, std_practice, std_rest
SELECT practice_id, iso_year, iso_week, scope, measure, numerator, denominator, rate,
       CASE WHEN rate IS NOT NULL AND denominator > 0 THEN round(greatest(0.0, least(1.0,
            (rate + 1.96 * 1.96 / (2 * denominator)
             - 1.96 * sqrt(rate * (1 - rate) / denominator + 1.96 * 1.96 / (4.0 * denominator * denominator)))
            / (1 + 1.96 * 1.96 / denominator))), 8) END AS lci,
       CASE WHEN rate IS NOT NULL AND denominator > 0 THEN round(greatest(0.0, least(1.0,
            (rate + 1.96 * 1.96 / (2 * denominator)
             + 1.96 * sqrt(rate * (1 - rate) / denominator + 1.96 * 1.96 / (4.0 * denominator * denominator)))
            / (1 + 1.96 * 1.96 / denominator))), 8) END AS uci
FROM (SELECT * FROM crude
      UNION ALL SELECT practice_id, iso_year, iso_week, 'Practice', measure, numerator, denominator, rate FROM std_practice
      UNION ALL SELECT practice_id, iso_year, iso_week, 'Rest', measure, numerator, denominator, rate FROM std_rest)
