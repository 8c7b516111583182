SELECT c.cus_id, c.first_name || ' ' || c.last_name AS customer_name, c.balance
FROM pub_buyer c
WHERE NOT EXISTS (
  SELECT 1 FROM pub_invoice i
  JOIN pub_inv_line l ON l.inv_number = i.inv_number
  JOIN pub_product p ON p.prod_code = l.prod_code
  WHERE i.cus_id = c.cus_id
    AND lower(strip_accents(p.descript)) = lower(strip_accents('Hex key set, 9-pc., metric'))
)
