SELECT prod_code, descript, stocking_date, onhand_units, vend_id
FROM pub_product
WHERE year(stocking_date) < 2002
ORDER BY stocking_date
