SELECT p.prod_code, p.descript, p.stocking_date, p.onhand_units
FROM pub_product p WHERE NOT EXISTS (SELECT 1 FROM pub_inv_line l WHERE l.prod_code = p.prod_code)
