-- uses: indicators
SELECT practice_id, CAST(isoyear(indicator_date) AS INTEGER) AS iso_year,
       CAST(week(indicator_date) AS INTEGER) AS iso_week, category,
       CAST(count(*) AS BIGINT) AS indicator_rows, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM indicators GROUP BY ALL
