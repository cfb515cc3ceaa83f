-- uses: feed_rows
SELECT source, iso_year, iso_week, category, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(max(delay) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM (
  SELECT source, category, CAST(isoyear(indicator_date) AS INTEGER) AS iso_year,
         CAST(week(indicator_date) AS INTEGER) AS iso_week,
         extract_date > CAST(date_trunc('week', indicator_date) AS DATE) + 7 AS late,
         extract_date - (CAST(date_trunc('week', indicator_date) AS DATE) + 6) AS delay
  FROM feed_rows
) r GROUP BY source, iso_year, iso_week, category
