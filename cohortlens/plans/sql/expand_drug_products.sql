-- uses: products
SELECT condition_id, product_id FROM products
