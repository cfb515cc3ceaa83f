-- uses: clinical_list
SELECT condition_id, condition_name, concept_id, term FROM clinical_list
