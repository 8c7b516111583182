SELECT table_name, column_name, null_count FROM (
  SELECT 'buyer' AS table_name, column_name, null_count FROM (
    UNPIVOT (SELECT count_if(cus_id IS NULL) AS cus_id, count_if(last_name IS NULL) AS last_name,
                    count_if(first_name IS NULL) AS first_name, count_if(area_code IS NULL) AS area_code,
                    count_if(phone_num IS NULL) AS phone_num, count_if(balance IS NULL) AS balance FROM buyer)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'vendor', column_name, null_count FROM (
    UNPIVOT (SELECT count_if(vend_id IS NULL) AS vend_id, count_if(vend_name IS NULL) AS vend_name,
                    count_if(contact IS NULL) AS contact, count_if(area_code IS NULL) AS area_code,
                    count_if(phone_num IS NULL) AS phone_num, count_if(state IS NULL) AS state,
                    count_if(prev_order IS NULL) AS prev_order FROM vendor)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'product', column_name, null_count FROM (
    UNPIVOT (SELECT count_if(prod_code IS NULL) AS prod_code, count_if(descript IS NULL) AS descript,
                    count_if(stocking_date IS NULL) AS stocking_date, count_if(onhand_units IS NULL) AS onhand_units,
                    count_if(min_units IS NULL) AS min_units, count_if(price IS NULL) AS price,
                    count_if(discount_rate IS NULL) AS discount_rate FROM product)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'invoice', column_name, null_count FROM (
    UNPIVOT (SELECT count_if(inv_number IS NULL) AS inv_number, count_if(cus_id IS NULL) AS cus_id,
                    count_if(inv_date IS NULL) AS inv_date, count_if(batch_ts IS NULL) AS batch_ts FROM invoice)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'inv_line', column_name, null_count FROM (
    UNPIVOT (SELECT count_if(inv_number IS NULL) AS inv_number, count_if(line_number IS NULL) AS line_number,
                    count_if(prod_code IS NULL) AS prod_code, count_if(num_units IS NULL) AS num_units,
                    count_if(unit_price IS NULL) AS unit_price, count_if(batch_ts IS NULL) AS batch_ts FROM inv_line)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
) WHERE null_count > 0
