SELECT prod_code, descript, amount, revenue_rank FROM (
  SELECT p.prod_code, p.descript, t.amount, CAST(rank() OVER (ORDER BY t.amount DESC) AS INTEGER) AS revenue_rank
  FROM (SELECT prod_code, CAST(SUM(num_units * unit_price) AS DECIMAL(31,2)) AS amount FROM pub_inv_line GROUP BY prod_code) t
  JOIN pub_product p ON p.prod_code = t.prod_code
) WHERE revenue_rank <= 10
