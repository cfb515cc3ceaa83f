-- uses: pairs
SELECT e.* FROM clinical_events e
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.source = e.source AND p.practice_id = e.practice_id)
  AND e.age BETWEEN 0 AND 120
  AND e.concept_id IS NOT NULL AND e.concept_id <> 0
  AND e.event_date >= DATE '2018-01-01' AND e.event_date <= e.extract_date
