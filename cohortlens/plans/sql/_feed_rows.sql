-- uses: valid_events, clinical_list, rx_keyed, local_list, national_list
SELECT source, feed, practice_id, patient_id, indicator_date, category,
       min(age) AS age, min(extract_date) AS extract_date
FROM (
  SELECT v.source, 'event_indicators' AS feed, v.practice_id, v.patient_id, v.event_date AS indicator_date,
         l.condition_name AS category, v.age, v.extract_date
  FROM valid_events v JOIN clinical_list l ON l.concept_id = v.concept_id
  UNION ALL
  SELECT k.source, CASE WHEN l.condition_id = 5267 THEN 'steroid_indicators_local'
                        ELSE 'inhaler_indicators_local' END,
         k.practice_id, k.patient_id, k.issue_date, l.condition_name, k.age, k.extract_date
  FROM rx_keyed k JOIN local_list l ON l.local_code = rtrim(k.local_code)
  WHERE k.clinical_system = 'EMIS Web'
    AND (l.condition_id <> 5267 OR (k.issue_type IS NOT NULL AND k.issue_type <> 'R'))
  UNION ALL
  SELECT k.source, CASE WHEN l.condition_id = 5267 THEN 'steroid_indicators_national'
                        ELSE 'inhaler_indicators_national' END,
         k.practice_id, k.patient_id, k.issue_date, l.condition_name, k.age, k.extract_date
  FROM rx_keyed k JOIN national_list l ON l.product_id = k.product_value
  WHERE l.condition_id <> 5267 OR (k.issue_type IS NOT NULL AND k.issue_type <> 'R')
) m
GROUP BY source, feed, practice_id, patient_id, indicator_date, category
