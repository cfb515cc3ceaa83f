SELECT DISTINCT condition_id, element, concept_id FROM code_rules
WHERE element IN ('self', 'descendants', 'descendants_or_self', 'exclude') AND concept_id IS NOT NULL
