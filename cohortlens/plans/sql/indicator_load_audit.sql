-- uses: feed_rows, catalog, indicators
WITH offers AS (
  SELECT source, feed, practice_id, patient_id, indicator_date, category,
         row_number() OVER (PARTITION BY practice_id, patient_id, indicator_date, category
                            ORDER BY late, source, list_position(['event_indicators', 'steroid_indicators_local',
                              'steroid_indicators_national', 'inhaler_indicators_local', 'inhaler_indicators_national'],
                              feed)) = 1 AS added
  FROM (SELECT DISTINCT source, feed, practice_id, patient_id, indicator_date, category FROM feed_rows)
  JOIN catalog USING (source))
SELECT CAST(row_number() OVER (PARTITION BY f.feed ORDER BY c.late, c.source) AS INTEGER) AS run, c.source, f.feed,
       CAST(c.load_week AS INTEGER) AS iso_year_week,
       (SELECT count(*) FROM offers o WHERE o.source = c.source AND o.feed = f.feed) AS offered_rows,
       (SELECT count(*) FROM offers o WHERE o.source = c.source AND o.feed = f.feed AND o.added) AS added_rows
FROM catalog c
CROSS JOIN (SELECT unnest(['event_indicators', 'steroid_indicators_local', 'steroid_indicators_national',
                           'inhaler_indicators_local', 'inhaler_indicators_national']) AS feed) f
