SELECT 'practice_usage' AS table_name, 'duplicate_key' AS violation,
       concat_ws('|', coalesce(practice_id, ''), CAST(iso_year AS VARCHAR), CAST(iso_week AS VARCHAR)) AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM practice_usage GROUP BY practice_id, iso_year, iso_week HAVING count(*) > 1
UNION ALL
SELECT 'practices', 'duplicate_key', coalesce(practice_id, ''), CAST(count(*) AS BIGINT)
FROM practices GROUP BY practice_id HAVING count(*) > 1
UNION ALL
SELECT 'concept_terms', 'duplicate_preferred', CAST(concept_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM concept_terms WHERE term_kind = 'preferred' GROUP BY concept_id HAVING count(*) > 1
UNION ALL
SELECT 'registrations', 'null_required', concat_ws('|', coalesce(practice_id, ''), CAST(patient_id AS VARCHAR)),
       CAST(count(*) AS BIGINT)
FROM registrations WHERE birth_date IS NULL GROUP BY practice_id, patient_id
