-- uses: feed_rows, catalog
SELECT practice_id, patient_id, indicator_date, age, category,
       CASE WHEN feed = 'event_indicators' THEN 'C' ELSE 'D' END AS kind,
       source, source_type, load_week
FROM (
  SELECT f.*, c.source_type, c.load_week,
         row_number() OVER (
           PARTITION BY f.practice_id, f.patient_id, f.indicator_date, f.category
           ORDER BY c.late, f.source,
             CASE f.feed WHEN 'event_indicators' THEN 0 WHEN 'steroid_indicators_local' THEN 1
                         WHEN 'steroid_indicators_national' THEN 2 WHEN 'inhaler_indicators_local' THEN 3
                         ELSE 4 END,
             f.age) AS rn
  FROM feed_rows f JOIN catalog c USING (source)
) ranked WHERE rn = 1
