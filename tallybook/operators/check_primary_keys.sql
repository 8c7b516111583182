SELECT 'buyer' AS table_name, CAST(cus_id AS VARCHAR) AS key_text, COUNT(*) AS copies, CAST(1 AS BIGINT) AS versions
FROM buyer WHERE cus_id IS NOT NULL GROUP BY cus_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'vendor', CAST(vend_id AS VARCHAR), COUNT(*), 1 FROM vendor WHERE vend_id IS NOT NULL GROUP BY vend_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'product', prod_code, COUNT(*), 1 FROM product WHERE prod_code IS NOT NULL GROUP BY prod_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoice', CAST(inv_number AS VARCHAR), COUNT(*), COUNT(DISTINCT batch_ts)
FROM invoice WHERE inv_number IS NOT NULL GROUP BY inv_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'inv_line', CAST(inv_number AS VARCHAR) || '|' || CAST(line_number AS VARCHAR), COUNT(*), COUNT(DISTINCT batch_ts)
FROM inv_line WHERE inv_number IS NOT NULL AND line_number IS NOT NULL
GROUP BY inv_number, line_number HAVING COUNT(*) > 1
