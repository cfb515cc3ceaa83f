-- uses: products, names, terms
SELECT p.condition_id, n.condition_name, p.product_id, coalesce(t.preferred, t.fallback) AS term
FROM products p JOIN names n USING (condition_id)
LEFT JOIN terms t ON t.concept_id = p.product_id
WHERE p.condition_id IN (5119, 5153, 5154, 5267)
