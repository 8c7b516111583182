SELECT 'invoice.cus_id' AS edge, CAST(c.cus_id AS VARCHAR) AS key_text, COUNT(*) AS child_rows
FROM invoice c LEFT JOIN (SELECT DISTINCT cus_id FROM buyer) p ON p.cus_id = c.cus_id
WHERE c.cus_id IS NOT NULL AND p.cus_id IS NULL GROUP BY c.cus_id
UNION ALL
SELECT 'inv_line.inv_number', CAST(c.inv_number AS VARCHAR), COUNT(*)
FROM inv_line c LEFT JOIN (SELECT DISTINCT inv_number FROM invoice) p ON p.inv_number = c.inv_number
WHERE c.inv_number IS NOT NULL AND p.inv_number IS NULL GROUP BY c.inv_number
UNION ALL
SELECT 'inv_line.prod_code', c.prod_code, COUNT(*)
FROM inv_line c LEFT JOIN (SELECT DISTINCT prod_code FROM product) p ON p.prod_code = c.prod_code
WHERE c.prod_code IS NOT NULL AND p.prod_code IS NULL GROUP BY c.prod_code
UNION ALL
SELECT 'product.vend_id', CAST(c.vend_id AS VARCHAR), COUNT(*)
FROM product c LEFT JOIN (SELECT DISTINCT vend_id FROM vendor) p ON p.vend_id = c.vend_id
WHERE c.vend_id IS NOT NULL AND p.vend_id IS NULL GROUP BY c.vend_id
