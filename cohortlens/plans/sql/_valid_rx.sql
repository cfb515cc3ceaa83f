-- uses: pairs
SELECT x.* FROM prescriptions x
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.source = x.source AND p.practice_id = x.practice_id)
  AND x.age BETWEEN 0 AND 120
  AND (coalesce(trim(x.local_code), '') <> '' OR coalesce(trim(x.product_code), '') <> '')
  AND x.issue_date >= DATE '2019-01-01' AND x.issue_date <= x.extract_date
