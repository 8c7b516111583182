SELECT table_name, row_key, column_name, old_value FROM (
  SELECT 'buyer' AS table_name, CAST(cus_id AS VARCHAR) AS row_key, column_name, old_value
  FROM (UNPIVOT (SELECT cus_id, last_name, first_name, mid_initial, area_code, phone_num FROM buyer)
        ON last_name, first_name, mid_initial, area_code, phone_num INTO NAME column_name VALUE old_value)
  UNION ALL
  SELECT 'product', prod_code, CASE WHEN column_name = 'prod_code_text' THEN 'prod_code' ELSE column_name END, old_value
  FROM (UNPIVOT (SELECT prod_code, prod_code AS prod_code_text, descript, stocking_date, price FROM product)
        ON prod_code_text, descript, stocking_date, price INTO NAME column_name VALUE old_value)
) WHERE trim(old_value) = '' OR old_value = 'NULL'
