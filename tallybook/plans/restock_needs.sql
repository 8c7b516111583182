SELECT p.prod_code, p.onhand_units, p.min_units, r.recent_units FROM pub_product p JOIN (
  SELECT l.prod_code, CAST(SUM(l.num_units) AS BIGINT) AS recent_units
  FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number
  WHERE i.inv_date > (SELECT MAX(inv_date) FROM pub_invoice) - 90
  GROUP BY l.prod_code
) r ON r.prod_code = p.prod_code
WHERE r.recent_units > p.onhand_units
