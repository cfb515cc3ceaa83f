-- uses: names
SELECT DISTINCT r.condition_id, n.condition_name, rtrim(r.local_code) AS local_code
FROM code_rules r JOIN names n USING (condition_id)
WHERE r.condition_id IN (5119, 5153, 5154, 5267) AND r.element = 'local'
  AND r.local_code IS NOT NULL AND rtrim(r.local_code) <> ''
