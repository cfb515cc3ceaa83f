SELECT DISTINCT r.condition_id, c.child_id AS product_id
FROM code_rules r JOIN concept_relations c
  ON c.relation = 'has_ingredient' AND c.parent_id = r.concept_id
WHERE r.element = 'ingredient'
