-- uses: valid_rx
SELECT source, practice_id, patient_id, issue_date, age, local_code, product_code, issue_type,
       clinical_system, extract_date FROM valid_rx
