SELECT vend_id, COUNT(*) AS products_short, CAST(SUM(min_units - onhand_units) AS BIGINT) AS units_short,
       CAST(SUM((min_units - onhand_units) * price) AS DECIMAL(21,2)) AS reorder_value
FROM pub_product WHERE onhand_units < min_units
GROUP BY vend_id
