SELECT l.inv_number, i.cus_id, i.inv_date, p.prod_code, p.descript, p.stocking_date, p.onhand_units, p.min_units,
       p.price, p.discount_rate, p.vend_id
FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number JOIN pub_product p ON p.prod_code = l.prod_code
