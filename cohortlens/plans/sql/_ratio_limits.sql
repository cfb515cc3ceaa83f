-- uses: ratio_scopes
SELECT practice_id, iso_year, iso_week, scope, relievers, preventers, sd,
       round(r, 8) AS ratio,
       CASE WHEN r IS NOT NULL AND sd IS NOT NULL THEN round(greatest(0.0, r - 1.96 * sd / sqrt(preventers)), 8) END AS lci,
       CASE WHEN r IS NOT NULL AND sd IS NOT NULL THEN round(r + 1.96 * sd / sqrt(preventers), 8) END AS uci
FROM (SELECT *, CASE WHEN preventers > 0 AND relievers IS NOT NULL THEN relievers / preventers END AS r
      FROM ratio_scopes)
