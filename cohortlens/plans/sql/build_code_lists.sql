-- uses: clinical_list, local_list, national_list
SELECT 'clinical' AS list_name, condition_id, condition_name, CAST(concept_id AS VARCHAR) AS code, term FROM clinical_list
UNION ALL
SELECT 'local_drug', condition_id, condition_name, local_code, CAST(NULL AS VARCHAR) FROM local_list
UNION ALL
SELECT 'national_drug', condition_id, condition_name, CAST(product_id AS VARCHAR), term FROM national_list
