SELECT condition_id, min(condition_name) AS condition_name,
       CASE WHEN condition_id IN (5119, 5153, 5154, 5267) THEN 'D' ELSE 'C' END AS kind
FROM code_rules
WHERE condition_id IN (1007, 1020, 1055, 4204, 4208, 4209, 4210, 7163, 7183, 5119, 5153, 5154, 5267)
GROUP BY condition_id
