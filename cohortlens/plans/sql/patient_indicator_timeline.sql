-- uses: indicators
SELECT practice_id, patient_id, category, indicator_date,
       lag(indicator_date) OVER w AS previous_date,
       CAST(indicator_date - lag(indicator_date) OVER w AS INTEGER) AS gap_days,
       CAST(row_number() OVER w AS INTEGER) AS sequence
FROM indicators
WINDOW w AS (PARTITION BY practice_id, patient_id, category ORDER BY indicator_date)
