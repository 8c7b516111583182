SELECT table_name, arrival_day, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'invoice' AS table_name, CAST(timezone('UTC', batch_ts) AS DATE) AS arrival_day,
         COUNT(*) AS rows, COUNT(DISTINCT (inv_number, cus_id, inv_date, batch_ts)) AS distinct_rows
  FROM invoice GROUP BY 2
  UNION ALL
  SELECT 'inv_line', CAST(timezone('UTC', batch_ts) AS DATE),
         COUNT(*), COUNT(DISTINCT (inv_number, line_number, prod_code, num_units, unit_price, batch_ts))
  FROM inv_line GROUP BY 2
) WHERE rows > distinct_rows
