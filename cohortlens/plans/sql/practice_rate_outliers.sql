-- uses: limits
SELECT p.practice_id, p.iso_year, p.iso_week, p.measure, round(p.rate, 8) AS rate, p.lci, p.uci,
       round(r.rate, 8) AS rest_rate,
       CASE WHEN p.lci > round(r.rate, 8) THEN 'above' ELSE 'below' END AS direction
FROM limits p JOIN limits r
  ON r.practice_id = p.practice_id AND r.iso_year = p.iso_year AND r.iso_week = p.iso_week
 AND r.measure = p.measure AND r.scope = 'Rest'
JOIN practices k ON k.practice_id = p.practice_id AND k.practice_key IS NOT NULL
WHERE p.scope = 'Practice' AND p.lci IS NOT NULL AND p.uci IS NOT NULL AND r.rate IS NOT NULL
  AND (p.lci > round(r.rate, 8) OR p.uci < round(r.rate, 8))
