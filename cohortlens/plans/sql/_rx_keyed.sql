-- uses: valid_rx
SELECT source, practice_id, patient_id, issue_date, age, extract_date, issue_type, clinical_system,
       local_code,
       CASE WHEN regexp_full_match(trim(product_code), '[0-9]+')
            THEN TRY_CAST(trim(product_code) AS BIGINT) END AS product_value
FROM valid_rx
