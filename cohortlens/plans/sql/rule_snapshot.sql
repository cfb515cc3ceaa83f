SELECT DISTINCT condition_id, condition_name, element, concept_id, local_code FROM code_rules
WHERE condition_id IN (1007, 1020, 1055, 4204, 4208, 4209, 4210, 7163, 7183, 5119, 5153, 5154, 5267)
