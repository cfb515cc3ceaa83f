-- uses: expanded
SELECT condition_id, concept_id FROM expanded
