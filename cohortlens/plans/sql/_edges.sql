SELECT DISTINCT parent_id, child_id FROM concept_relations
WHERE relation = 'is_a' AND parent_id IS NOT NULL AND child_id IS NOT NULL
