-- uses: ratio_inputs
SELECT practice_id, iso_year, iso_week, 'Practice' AS scope, relievers, preventers, sd_network AS sd
FROM ratio_inputs
UNION ALL
SELECT practice_id, iso_year, iso_week, 'Rest',
       CAST(sum(relievers) OVER wk - coalesce(relievers, 0) AS BIGINT),
       CAST(sum(preventers) OVER wk - coalesce(preventers, 0) AS BIGINT), sd_rest
FROM ratio_inputs WINDOW wk AS (PARTITION BY iso_year, iso_week)
