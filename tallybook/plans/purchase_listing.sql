SELECT i.cus_id, l.inv_number, strftime(i.inv_date, '%B %-d, %Y') AS invoice_date, p.descript,
       l.num_units, '$' || CAST(l.unit_price AS VARCHAR) AS unit_price
FROM pub_inv_line l
JOIN pub_invoice i ON i.inv_number = l.inv_number
JOIN pub_product p ON p.prod_code = l.prod_code
JOIN pub_buyer c ON c.cus_id = i.cus_id
ORDER BY i.cus_id, l.inv_number, lower(strip_accents(p.descript))
