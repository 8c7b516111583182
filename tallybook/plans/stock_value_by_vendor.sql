SELECT vend_id, COUNT(*) AS products, CAST(SUM(onhand_units) AS BIGINT) AS units_on_hand,
       CAST(SUM(onhand_units * price) AS DECIMAL(21,2)) AS stock_value
FROM pub_product GROUP BY vend_id
