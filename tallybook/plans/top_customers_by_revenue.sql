SELECT cus_id, first_name, last_name, amount, revenue_rank FROM (
  SELECT c.cus_id, c.first_name, c.last_name, t.amount, CAST(rank() OVER (ORDER BY t.amount DESC) AS INTEGER) AS revenue_rank
  FROM (SELECT i.cus_id, CAST(SUM(l.num_units * l.unit_price) AS DECIMAL(31,2)) AS amount
        FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number GROUP BY i.cus_id) t
  JOIN pub_buyer c ON c.cus_id = t.cus_id
) WHERE revenue_rank <= 10
