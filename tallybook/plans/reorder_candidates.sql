SELECT p.prod_code, p.descript, p.onhand_units, p.min_units, p.min_units - p.onhand_units AS shortfall, v.vend_id, v.vend_name
FROM pub_product p LEFT JOIN pub_vendor v ON v.vend_id = p.vend_id
WHERE p.onhand_units < p.min_units
