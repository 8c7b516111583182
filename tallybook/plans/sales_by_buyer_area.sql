SELECT c.area_code, COUNT(DISTINCT c.cus_id) AS buyers, CAST(SUM(l.num_units * l.unit_price) AS DECIMAL(31,2)) AS amount
FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number JOIN pub_buyer c ON c.cus_id = i.cus_id
GROUP BY c.area_code
