SELECT table_name, kept, total - kept AS deleted FROM (
  SELECT 'buyer' AS table_name, count_if(NOT coalesce(balance < 0, false)) AS kept, COUNT(*) AS total FROM pub_buyer
  UNION ALL
  SELECT 'vendor', count_if(NOT coalesce(prev_order = 'N', false)), COUNT(*) FROM pub_vendor
  UNION ALL
  SELECT 'product', count_if(NOT EXISTS (SELECT 1 FROM pub_vendor v WHERE v.vend_id = p.vend_id AND v.prev_order = 'N')), COUNT(*)
  FROM pub_product p
  UNION ALL
  SELECT 'invoice', count_if(NOT EXISTS (SELECT 1 FROM pub_buyer b WHERE b.cus_id = i.cus_id AND b.balance < 0)), COUNT(*)
  FROM pub_invoice i
  UNION ALL
  SELECT 'inv_line', count_if(
      NOT EXISTS (SELECT 1 FROM pub_invoice i JOIN pub_buyer b ON b.cus_id = i.cus_id
                  WHERE i.inv_number = l.inv_number AND b.balance < 0)
      AND NOT EXISTS (SELECT 1 FROM pub_product p JOIN pub_vendor v ON v.vend_id = p.vend_id
                      WHERE p.prod_code = l.prod_code AND v.prev_order = 'N')), COUNT(*)
  FROM pub_inv_line l
)
