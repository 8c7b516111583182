SELECT p.prod_code, p.price, count_if(l.unit_price < p.price) AS lines_below, count_if(l.unit_price = p.price) AS lines_at,
       count_if(l.unit_price > p.price) AS lines_above,
       CAST(SUM((p.price - l.unit_price) * l.num_units) AS DECIMAL(32,2)) AS price_gap
FROM pub_inv_line l JOIN pub_product p ON p.prod_code = l.prod_code
GROUP BY p.prod_code, p.price
