-- uses: concept_rules, reach
(SELECT condition_id, concept_id FROM concept_rules WHERE element IN ('self', 'descendants_or_self')
 UNION
 SELECT r.condition_id, x.concept_id FROM concept_rules r JOIN reach x ON x.seed = r.concept_id
 WHERE r.element IN ('descendants', 'descendants_or_self'))
EXCEPT
(SELECT condition_id, concept_id FROM concept_rules WHERE element = 'exclude'
 UNION
 SELECT r.condition_id, x.concept_id FROM concept_rules r JOIN reach x ON x.seed = r.concept_id
 WHERE r.element = 'exclude')
