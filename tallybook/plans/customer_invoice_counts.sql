SELECT i.cus_id, COUNT(DISTINCT l.inv_number) AS num_invoices,
       CAST(SUM(l.num_units * l.unit_price) AS DECIMAL(31,2)) AS total_purchases
FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number
GROUP BY i.cus_id
