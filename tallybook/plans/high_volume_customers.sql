SELECT c.cus_id, c.first_name || ' ' || c.last_name AS customer_name, t.total_units
FROM (
  SELECT i.cus_id, CAST(SUM(l.num_units) AS BIGINT) AS total_units
  FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number
  GROUP BY i.cus_id
  HAVING SUM(l.num_units) >= 7
) t JOIN pub_buyer c ON c.cus_id = t.cus_id
