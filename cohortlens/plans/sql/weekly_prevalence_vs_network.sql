-- uses: practice_week
SELECT practice_id, iso_year, iso_week, AsthmaPrevalence AS prevalent, TotalDenominator AS population,
       CASE WHEN TotalDenominator > 0 THEN round(AsthmaPrevalence / TotalDenominator, 8) END AS rate,
       CAST(sum(AsthmaPrevalence) OVER wk - AsthmaPrevalence AS BIGINT) AS rest_prevalent,
       CAST(sum(TotalDenominator) OVER wk - TotalDenominator AS BIGINT) AS rest_population,
       CASE WHEN sum(TotalDenominator) OVER wk - TotalDenominator > 0
            THEN round((sum(AsthmaPrevalence) OVER wk - AsthmaPrevalence)
                       / (sum(TotalDenominator) OVER wk - TotalDenominator), 8) END AS rest_rate
FROM practice_week
WINDOW wk AS (PARTITION BY iso_year, iso_week)
