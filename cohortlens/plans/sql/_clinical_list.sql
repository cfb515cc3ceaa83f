-- uses: expanded, names, terms
SELECT x.condition_id, n.condition_name, x.concept_id, coalesce(t.preferred, t.fallback) AS term
FROM expanded x JOIN names n USING (condition_id) LEFT JOIN terms t USING (concept_id)
WHERE x.condition_id IN (1007, 1020, 1055, 4204, 4208, 4209, 4210, 7163, 7183)
