SELECT v.vend_id, v.vend_name, COUNT(DISTINCT l.prod_code) AS products_sold, CAST(SUM(l.num_units) AS BIGINT) AS units,
       CAST(SUM(l.num_units * l.unit_price) AS DECIMAL(31,2)) AS amount
FROM pub_inv_line l JOIN pub_product p ON p.prod_code = l.prod_code JOIN pub_vendor v ON v.vend_id = p.vend_id
GROUP BY v.vend_id, v.vend_name
