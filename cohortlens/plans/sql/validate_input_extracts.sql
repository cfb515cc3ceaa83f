-- uses: pairs
SELECT 'clinical_events' AS table_name, e.source, e.practice_id, e.patient_id, e.event_date AS record_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = e.source AND p.practice_id = e.practice_id) THEN 'unlisted_source'
            WHEN e.age IS NULL OR e.age < 0 OR e.age > 120 THEN 'age_invalid'
            WHEN e.concept_id IS NULL OR e.concept_id = 0 THEN 'code_blank'
            WHEN e.event_date < DATE '2018-01-01' THEN 'before_floor'
            WHEN e.event_date > e.extract_date THEN 'after_extract' END AS reason
FROM clinical_events e
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = e.source AND p.practice_id = e.practice_id)
   OR e.age IS NULL OR e.age < 0 OR e.age > 120 OR e.concept_id IS NULL OR e.concept_id = 0
   OR e.event_date < DATE '2018-01-01' OR e.event_date > e.extract_date
UNION ALL
SELECT 'prescriptions', x.source, x.practice_id, x.patient_id, x.issue_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = x.source AND p.practice_id = x.practice_id) THEN 'unlisted_source'
            WHEN x.age IS NULL OR x.age < 0 OR x.age > 120 THEN 'age_invalid'
            WHEN coalesce(trim(x.local_code), '') = '' AND coalesce(trim(x.product_code), '') = '' THEN 'code_blank'
            WHEN x.issue_date < DATE '2019-01-01' THEN 'before_floor'
            WHEN x.issue_date > x.extract_date THEN 'after_extract' END
FROM prescriptions x
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = x.source AND p.practice_id = x.practice_id)
   OR x.age IS NULL OR x.age < 0 OR x.age > 120
   OR (coalesce(trim(x.local_code), '') = '' AND coalesce(trim(x.product_code), '') = '')
   OR x.issue_date < DATE '2019-01-01' OR x.issue_date > x.extract_date
