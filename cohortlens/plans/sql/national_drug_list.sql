-- uses: national_list
SELECT condition_id, condition_name, product_id, term FROM national_list
