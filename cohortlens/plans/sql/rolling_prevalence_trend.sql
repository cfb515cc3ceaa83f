-- uses: practice_week
SELECT a.practice_id, a.iso_year, a.iso_week, count(*) FILTER (WHERE own) AS weeks,
       CAST(sum(prev) FILTER (WHERE own) AS BIGINT) AS prevalent, CAST(sum(pop) FILTER (WHERE own) AS BIGINT) AS population,
       CASE WHEN sum(pop) FILTER (WHERE own) > 0
            THEN round(sum(prev) FILTER (WHERE own) / sum(pop) FILTER (WHERE own), 8) END AS rate,
       CAST(coalesce(sum(prev) FILTER (WHERE NOT own), 0) AS BIGINT) AS rest_prevalent,
       CAST(coalesce(sum(pop) FILTER (WHERE NOT own), 0) AS BIGINT) AS rest_population,
       CASE WHEN sum(pop) FILTER (WHERE NOT own) > 0
            THEN round(sum(prev) FILTER (WHERE NOT own) / sum(pop) FILTER (WHERE NOT own), 8) END AS rest_rate
FROM (SELECT x.practice_id, x.iso_year, x.iso_week, x.practice_id = y.practice_id AS own,
             y.AsthmaPrevalence AS prev, y.TotalDenominator AS pop
      FROM practice_week x JOIN practice_week y
        ON y.week_start BETWEEN x.week_start - INTERVAL 84 DAY AND x.week_start) a
GROUP BY ALL
