SELECT condition_id, min(condition_name) AS condition_name FROM code_rules GROUP BY condition_id
