-- uses: latest
SELECT CAST(isoyear(ws) AS INTEGER) AS iso_year, CAST(week(ws) AS INTEGER) AS iso_week,
       CAST(isoyear(ws) * 100 + week(ws) AS INTEGER) AS year_week,
       ws AS week_start, CAST(ws + 6 AS DATE) AS week_end, CAST(ws - 84 AS DATE) AS lookback_start
FROM (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2018-12-31', CAST(last_monday AS TIMESTAMP),
                                     INTERVAL 7 DAY)) AS DATE) AS ws
  FROM (
    SELECT make_date(CAST(year_week // 100 AS INTEGER), 1, 4)
           - CAST(isodow(make_date(CAST(year_week // 100 AS INTEGER), 1, 4)) - 1 AS INTEGER)
           + CAST(7 * (year_week % 100 - 1) AS INTEGER) AS last_monday
    FROM latest
  ) l
)
