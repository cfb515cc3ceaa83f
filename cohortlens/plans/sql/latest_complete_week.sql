-- uses: latest
SELECT CAST(year_week // 100 AS INTEGER) AS iso_year, CAST(year_week % 100 AS INTEGER) AS iso_week,
       CAST(year_week AS INTEGER) AS year_week FROM latest
