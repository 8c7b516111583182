SELECT CAST(y.year AS INTEGER) AS year, c.cus_id, COUNT(i.inv_number) > 0 AS active, COUNT(i.inv_number) AS invoices
FROM (SELECT DISTINCT year(inv_date) AS year FROM pub_invoice) y
CROSS JOIN pub_buyer c
LEFT JOIN pub_invoice i ON i.cus_id = c.cus_id AND year(i.inv_date) = y.year
GROUP BY y.year, c.cus_id
