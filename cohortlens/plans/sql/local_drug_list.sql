-- uses: local_list
SELECT condition_id, condition_name, local_code FROM local_list
