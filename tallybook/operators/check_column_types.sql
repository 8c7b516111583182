SELECT table_name, column_name, problem, rows FROM (
  SELECT 'buyer' AS table_name, 'last_name' AS column_name, 'too_long' AS problem, count_if(length(last_name) > 100) AS rows FROM buyer
  UNION ALL SELECT 'buyer', 'first_name', 'too_long', count_if(length(first_name) > 100) FROM buyer
  UNION ALL SELECT 'buyer', 'mid_initial', 'too_long', count_if(length(mid_initial) > 1 AND trim(mid_initial) <> '' AND mid_initial <> 'NULL') FROM buyer
  UNION ALL SELECT 'buyer', 'area_code', 'too_long', count_if(length(area_code) > 3) FROM buyer
  UNION ALL SELECT 'buyer', 'phone_num', 'too_long', count_if(length(phone_num) > 8) FROM buyer
  UNION ALL SELECT 'vendor', 'vend_name', 'too_long', count_if(length(vend_name) > 100) FROM vendor
  UNION ALL SELECT 'vendor', 'contact', 'too_long', count_if(length(contact) > 50) FROM vendor
  UNION ALL SELECT 'vendor', 'area_code', 'too_long', count_if(length(area_code) > 3) FROM vendor
  UNION ALL SELECT 'vendor', 'phone_num', 'too_long', count_if(length(phone_num) > 8) FROM vendor
  UNION ALL SELECT 'vendor', 'state', 'too_long', count_if(length(state) > 2) FROM vendor
  UNION ALL SELECT 'vendor', 'prev_order', 'too_long', count_if(length(prev_order) > 1) FROM vendor
  UNION ALL SELECT 'product', 'prod_code', 'too_long', count_if(length(prod_code) > 8) FROM product
  UNION ALL SELECT 'product', 'descript', 'too_long', count_if(length(descript) > 150) FROM product
  UNION ALL SELECT 'product', 'stocking_date', 'bad_date', count_if(stocking_date IS NOT NULL AND stocked IS NULL) FROM p_parsed
  UNION ALL SELECT 'product', 'price', 'bad_number', count_if(price IS NOT NULL AND list_price IS NULL) FROM p_parsed
  UNION ALL SELECT 'invoice', 'inv_date', 'bad_date', count_if(inv_date IS NOT NULL AND NOT coalesce(
      regexp_matches(trim(inv_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_cast(
        split_part(trim(inv_date), '/', 3) || '-' || lpad(split_part(trim(inv_date), '/', 1), 2, '0') || '-' ||
        lpad(split_part(trim(inv_date), '/', 2), 2, '0') AS DATE) IS NOT NULL, false)) FROM invoice
) WHERE rows > 0
