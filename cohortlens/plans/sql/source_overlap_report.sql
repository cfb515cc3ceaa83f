-- uses: feed_rows, catalog, indicators
SELECT o.source, CAST(count(*) AS BIGINT) AS offered,
       CAST(count(*) FILTER (WHERE o.source = i.source) AS BIGINT) AS won,
       CAST(count(*) FILTER (WHERE o.source <> i.source) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE o.source <> i.source AND o.age IS DISTINCT FROM i.age) AS BIGINT) AS age_differs
FROM (
  SELECT source, practice_id, patient_id, indicator_date, category,
         arg_min(age, CASE feed WHEN 'event_indicators' THEN 0 WHEN 'steroid_indicators_local' THEN 1
                                WHEN 'steroid_indicators_national' THEN 2 WHEN 'inhaler_indicators_local' THEN 3
                                ELSE 4 END * 1000 + coalesce(age, 999)) AS age
  FROM feed_rows GROUP BY ALL
) o JOIN indicators i USING (practice_id, patient_id, indicator_date, category)
GROUP BY o.source
