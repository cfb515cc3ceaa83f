-- uses: clinical_list, national_list, terms
SELECT list_name, condition_id, code, issue, terms FROM (
  SELECT c.list_name, c.condition_id, c.code,
         CASE WHEN t.concept_id IS NULL OR (t.preferred IS NULL AND t.fallback IS NULL) THEN 'no_term' END AS issue,
         CAST(0 AS BIGINT) AS terms
  FROM (SELECT 'clinical' AS list_name, condition_id, concept_id AS code FROM clinical_list
        UNION ALL SELECT 'national_drug', condition_id, product_id FROM national_list) c
  LEFT JOIN terms t ON t.concept_id = c.code
  UNION ALL
  SELECT c.list_name, c.condition_id, c.code, 'several_fallback_terms', CAST(t.fallbacks AS BIGINT)
  FROM (SELECT 'clinical' AS list_name, condition_id, concept_id AS code FROM clinical_list
        UNION ALL SELECT 'national_drug', condition_id, product_id FROM national_list) c
  JOIN terms t ON t.concept_id = c.code
  WHERE t.fallbacks >= 2
) x WHERE issue IS NOT NULL
