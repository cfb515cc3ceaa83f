-- uses: population, indicators
WITH people AS (
  SELECT practice_id, patient_id, iso_year, iso_week, week_start, week_end,
         CASE WHEN age <= 4 THEN '00to04' WHEN age <= 15 THEN '05to15' WHEN age <= 64 THEN '16to64' ELSE '65Plus' END AS band
  FROM population
),
ill AS (
  SELECT DISTINCT practice_id, patient_id, category, CAST(date_trunc('week', indicator_date) AS DATE) AS week_start
  FROM indicators
),
rated AS (
  SELECT p.iso_year, p.iso_week, p.week_start, k.infection, b.age_band, count(*) AS patients, count(i.category) AS cases,
         count(i.category) * 100000.0::DOUBLE / count(*) AS rate
  FROM people p
  CROSS JOIN (VALUES ('UpperRespiratoryInfection-WRpt'), ('Influenza-likeIllness-WRpt'),
                     ('LowerRespiratoryTractInfection-WRpt')) k(infection)
  JOIN (VALUES ('00to04'), ('05to15'), ('16to64'), ('65Plus'), ('All')) b(age_band) ON b.age_band IN (p.band, 'All')
  LEFT JOIN ill i ON i.practice_id = p.practice_id AND i.patient_id = p.patient_id
                 AND i.week_start = p.week_start AND i.category = k.infection
  GROUP BY ALL
),
seasons AS (
  SELECT a.iso_year, a.iso_week, a.infection, a.age_band, a.patients, a.cases, round(a.rate, 4) AS rate,
         round(avg(e.rate), 4) AS expected, round(avg(e.rate) + 1.96 * stddev_samp(e.rate), 4) AS threshold
  FROM rated a LEFT JOIN rated e
    ON e.infection = a.infection AND e.age_band = a.age_band AND a.week_start - e.week_start > 300
   AND abs((a.week_start - e.week_start) // 7 - 52 * CAST(round((a.week_start - e.week_start) / 364.0) AS BIGINT)) <= 2
  GROUP BY a.iso_year, a.iso_week, a.infection, a.age_band, a.patients, a.cases, a.rate
)
SELECT *, rate > threshold AS alert FROM seasons
