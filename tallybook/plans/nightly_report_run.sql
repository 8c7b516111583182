WITH
line_buyers AS (SELECT DISTINCT i.cus_id FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number),
hex_buyers AS (
  SELECT DISTINCT i.cus_id FROM pub_inv_line l
  JOIN pub_invoice i ON i.inv_number = l.inv_number
  JOIN pub_product p ON p.prod_code = l.prod_code
  WHERE lower(strip_accents(p.descript)) = lower(strip_accents('Hex key set, 9-pc., metric'))
),
unit_totals AS (
  SELECT i.cus_id, SUM(l.num_units) AS units FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number GROUP BY i.cus_id
)
SELECT 'purchase_listing' AS report_name, (SELECT COUNT(*) FROM pub_inv_line) AS rows
UNION ALL SELECT 'purchase_subtotals', (SELECT COUNT(*) FROM pub_inv_line)
UNION ALL SELECT 'customer_purchase_summary', (SELECT COUNT(*) FROM line_buyers)
UNION ALL SELECT 'invoice_totals', (SELECT COUNT(DISTINCT inv_number) FROM pub_inv_line)
UNION ALL SELECT 'customer_invoice_totals', (SELECT COUNT(DISTINCT inv_number) FROM pub_inv_line)
UNION ALL SELECT 'active_customers', (SELECT COUNT(DISTINCT cus_id) FROM pub_invoice)
UNION ALL SELECT 'inactive_customers', (SELECT COUNT(*) FROM pub_buyer WHERE cus_id NOT IN (SELECT cus_id FROM pub_invoice))
UNION ALL SELECT 'balance_summary', 1
UNION ALL SELECT 'customer_purchase_stats', (SELECT COUNT(*) FROM line_buyers)
UNION ALL SELECT 'customer_invoice_counts', (SELECT COUNT(*) FROM line_buyers)
UNION ALL SELECT 'inactive_balance_summary', 1
UNION ALL SELECT 'customers_without_product', (SELECT COUNT(*) FROM pub_buyer WHERE cus_id NOT IN (SELECT cus_id FROM hex_buyers))
UNION ALL SELECT 'product_buyer_summary', (SELECT COUNT(*) FROM hex_buyers)
UNION ALL SELECT 'high_volume_customers', (SELECT COUNT(*) FROM unit_totals WHERE units >= 7)
UNION ALL SELECT 'products_without_vendor', (SELECT COUNT(*) FROM pub_product WHERE vend_id IS NULL)
UNION ALL SELECT 'product_vendor_lookup', (
  SELECT COUNT(*) FROM pub_product p JOIN pub_vendor v ON v.vend_id = p.vend_id
  WHERE lower(strip_accents(p.descript)) = lower(strip_accents('Hex key set, 9-pc., metric')))
UNION ALL SELECT 'products_stocked_before', (SELECT COUNT(*) FROM pub_product WHERE stocking_date < DATE '2002-01-01')
