-- uses: annual
WITH measured AS (
  UNPIVOT (SELECT *, CASE WHEN age <= 4 THEN 0 WHEN age <= 15 THEN 1 WHEN age <= 64 THEN 2 ELSE 3 END AS band
           FROM annual)
  ON upper_infections, flu_like_illnesses, lower_infections, exacerbations, reviews, plans_given, plans_declined,
     admissions, casualty_visits, relievers, preventers, prednisolone
  INTO NAME measure VALUE events),
weights AS (
  SELECT iso_year, band, count(*) / sum(count(*)) OVER (PARTITION BY iso_year) AS weight
  FROM measured WHERE measure = 'reviews' GROUP BY iso_year, band),
sides AS (
  SELECT p.practice_id, m.iso_year, m.measure, m.practice_id = p.practice_id AS own, m.band,
         count(*) AS patients, count(*) FILTER (WHERE events > 0) AS affected
  FROM (SELECT DISTINCT practice_id, iso_year FROM annual) p JOIN measured m ON m.iso_year = p.iso_year
  GROUP BY ALL),
rates AS (
  SELECT practice_id, iso_year, measure, own, sum(patients) AS patients, sum(affected) AS affected,
         sum(affected / patients * weight) AS rate
  FROM sides JOIN weights USING (iso_year, band) GROUP BY ALL)
SELECT o.practice_id, k.practice_key, o.iso_year, o.measure,
       CAST(o.patients AS BIGINT) AS patients, CAST(o.affected AS BIGINT) AS affected, round(o.rate, 8) AS rate,
       round(greatest(0.0, (o.rate + 1.96 * 1.96 / (2 * o.patients)
             - 1.96 * sqrt(greatest(0.0, o.rate * (1 - o.rate)) / o.patients + 1.96 * 1.96 / (4.0 * o.patients * o.patients)))
             / (1 + 1.96 * 1.96 / o.patients)), 8) AS lci,
       round(least(1.0, (o.rate + 1.96 * 1.96 / (2 * o.patients)
             + 1.96 * sqrt(greatest(0.0, o.rate * (1 - o.rate)) / o.patients + 1.96 * 1.96 / (4.0 * o.patients * o.patients)))
             / (1 + 1.96 * 1.96 / o.patients)), 8) AS uci,
       round(r.rate, 8) AS rest_rate
FROM rates o
JOIN practices k ON k.practice_id = o.practice_id AND k.practice_key IS NOT NULL
LEFT JOIN rates r ON r.practice_id = o.practice_id AND r.iso_year = o.iso_year AND r.measure = o.measure AND NOT r.own
WHERE o.own
