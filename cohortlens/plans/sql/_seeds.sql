SELECT DISTINCT concept_id AS seed FROM code_rules
WHERE element IN ('descendants', 'descendants_or_self', 'exclude') AND concept_id IS NOT NULL
