SELECT prod_code, descript, stocking_date FROM pub_product WHERE vend_id IS NULL
