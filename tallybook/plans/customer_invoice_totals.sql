SELECT c.cus_id, i.inv_number, '$' || CAST(CAST(t.total AS DECIMAL(31,2)) AS VARCHAR) AS invoice_total
FROM (
  SELECT inv_number, SUM(num_units * unit_price) AS total FROM pub_inv_line GROUP BY inv_number
) t
JOIN pub_invoice i ON i.inv_number = t.inv_number
JOIN pub_buyer c ON c.cus_id = i.cus_id
ORDER BY c.cus_id, i.inv_number
