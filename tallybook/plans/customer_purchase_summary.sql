SELECT c.cus_id, '$' || CAST(c.balance AS VARCHAR) AS balance,
       '$' || CAST(CAST(t.total AS DECIMAL(31,2)) AS VARCHAR) AS total_purchases
FROM (
  SELECT i.cus_id, SUM(l.num_units * l.unit_price) AS total
  FROM pub_invoice i JOIN pub_inv_line l ON l.inv_number = i.inv_number
  GROUP BY i.cus_id
) t JOIN pub_buyer c ON c.cus_id = t.cus_id
ORDER BY c.cus_id
