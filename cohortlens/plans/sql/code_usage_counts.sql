-- uses: clinical_list
SELECT l.condition_id, l.concept_id,
       CAST(count(e.concept_id) AS BIGINT) AS event_rows,
       CAST(count(DISTINCT CASE WHEN e.concept_id IS NOT NULL THEN (e.practice_id, e.patient_id) END) AS BIGINT) AS patients,
       min(e.event_date) AS first_date, max(e.event_date) AS last_date
FROM clinical_list l LEFT JOIN clinical_events e ON e.concept_id = l.concept_id
GROUP BY l.condition_id, l.concept_id
